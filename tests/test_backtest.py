"""Test the backtest on a Sell with no position, a repeated Buy and a position left open."""

import pytest

from barloom.operators.backtest import summarize_backtest, with_drawdowns, with_equity
from barloom.operators.performance import combine_portfolios, build_round_trips
from barloom.sources.tables import TRADE_SIGNALS
from tests.comparing import assert_same_rows
from tests.made_up import LATE_TIMESTAMP, NAN, day, make_df

CLOSES = (10, 10, 12, 9, 11, 20, 10, 15)
SIGNAL_CODES = (1, 2, 2, 0, 1, 1, 2, 0)


def calls(symbol="A", closes=CLOSES, codes=SIGNAL_CODES, first=0) -> list[tuple]:
    return [
        (symbol, day(i), *signal, LATE_TIMESTAMP)
        for i, signal in enumerate(zip(closes, codes), first)
    ]


def test_equity_curve_and_drawdowns_per_bar(spark):
    equity_curve = with_drawdowns(with_equity(make_df(spark, TRADE_SIGNALS, calls())))
    equity_curve = equity_curve.orderBy("bar_date").toPandas()
    assert (
        list(equity_curve["trading_action"])
        == "Hold Buy Hold Hold Sell Hold Buy Hold".split()
    )
    assert list(equity_curve["portfolio_value"]) == pytest.approx(
        [100, 100, 120, 90, 110, 110, 110, 165]
    )
    assert list(equity_curve["holdings"]) == pytest.approx(
        [0, 10, 10, 10, 0, 0, 11, 11]
    )
    assert list(equity_curve["drawdown"]) == pytest.approx(
        [0, 0, 0, 0.25, 1 / 12, 1 / 12, 1 / 12, 0]
    )


def test_backtest_summary_metrics(spark):
    signals_df = make_df(
        spark, TRADE_SIGNALS, calls() + calls("IDLE", codes=[0, None, 1, 3])
    )
    traded, idle = (
        summarize_backtest(signals_df, capital=1000.0).orderBy("symbol").collect()
    )
    assert traded[1:] == pytest.approx((8, 3, 1650, 0.65, 6.419610, 0.25))
    assert idle[1:] == (4, 0, 1000, 0, 0, 0)


def test_scaling_close_prices_changes_only_holdings(spark):
    baseline_df, scaled_df = (
        with_equity(
            make_df(spark, TRADE_SIGNALS, calls(closes=[factor * c for c in CLOSES]))
        )
        for factor in (1, 0.037)
    )
    assert_same_rows(
        baseline_df.drop("close_price", "holdings"),
        scaled_df.drop("close_price", "holdings"),
    )


def test_trade_returns_compound_to_total_return(spark):
    closed_trade, open_trade = sorted(
        build_round_trips(make_df(spark, TRADE_SIGNALS, calls())).collect()
    )
    assert (closed_trade.is_open, closed_trade.bars_held, closed_trade.exit_date) == (
        False,
        3,
        day(4),
    )
    assert (open_trade.is_open, open_trade.bars_held, open_trade.exit_price) == (
        True,
        1,
        15,
    )
    assert (1 + closed_trade.trade_return) * (
        1 + open_trade.trade_return
    ) == pytest.approx(1.65)


def test_combined_curve_adds_late_symbol_and_forward_fills_its_value(spark):
    signals_df = make_df(
        spark, TRADE_SIGNALS, calls() + calls("B", [5, 10], [2, 0], first=2)
    )
    equity_curve = combine_portfolios(signals_df).orderBy("bar_date").toPandas()
    assert list(equity_curve["n_symbols"]) == [1, 1, 2, 2, 2, 2, 2, 2]
    assert list(equity_curve["total_value"]) == pytest.approx(
        [100, 100, 220, 290, 310, 310, 310, 365]
    )


@pytest.mark.parametrize("close", [None, NAN, 0])
def test_backtest_raises_on_invalid_close_price(spark, close):
    signals_df = make_df(
        spark, TRADE_SIGNALS, calls(closes=[10, close, 12], codes=[0, 2, 0])
    )
    with pytest.raises(Exception, match="finite, positive close_price"):
        summarize_backtest(signals_df).collect()
