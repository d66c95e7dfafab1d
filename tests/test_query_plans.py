"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest
from barloom.plans.catalogue import QUERIES
from barloom.sources.tables import DAILY_BARS, MODEL_SCORES
from tests.made_up import bars

# Deduplicating to the latest version takes one shuffle; any others come from the query itself.
EXPECTED_SHUFFLE_COUNTS = {
    "read_price_files": 0,
    "ohlcv_chart_series": 0,
    "soft_vote": 1,
    "bar_quality_audit": 2,
    "model_rows": 2,
    "scaled_features": 2,
    "backtest_summary": 2,
    "round_trip_trades": 2,
    "period_performance": 2,
    "threshold_sweep": 2,
    "intraday_rule_backtest": 3,
}


@pytest.fixture
def plan_of(spark, supplied, capsys):
    def explain(name, **options):
        QUERIES[name](spark, str(supplied / "sf0.001"), **options).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert operators(plan).count("Scan") == 1
    assert operators(plan).count("Exchange") == EXPECTED_SHUFFLE_COUNTS[name]
    assert not re.search("Python|InArrow|InPandas|Join|Cartesian|SinglePartition", plan)


def test_deduplication_partially_aggregates_before_first_shuffle(plan_of):
    assert operators(plan_of("rolling_volatility"))[:3] == [
        "Scan",
        "HashAggregate",
        "Exchange",
    ]


def test_symbol_and_date_filters_are_pushed_down(plan_of):
    filters = re.search(
        "PushedFilters: .*", plan_of("load_price_history", symbols=["A", "B"])
    )[0]
    assert "In(symbol" in filters
    assert "GreaterThanOrEqual(bar_date,2020-07-01)" in filters


def test_unused_columns_and_indicators_are_pruned(plan_of):
    assert "ReadSchema: struct<bar_date:date>" in plan_of("calendar_dimension")
    assert not re.search(
        "volume|_fast|_signal|true_range", plan_of("relative_strength_index")
    )


def test_all_indicators_share_three_sorts(plan_of):
    assert operators(plan_of("model_rows")).count("Sort") == 3


@pytest.mark.parametrize(
    ("name", "shuffles"), [("smote_balance", 2), ("ensemble_signals", 3)]
)
def test_balancing_and_fitting_scan_bars_once(plan_of, name, shuffles):
    plan_nodes = operators(plan_of(name))
    assert [plan_nodes.count(node) for node in ("Scan", "FlatMapGroupsInArrow")] == [
        1,
        1,
    ]
    assert plan_nodes.count("Exchange") == shuffles
