"""Test that approximate quantiles are within the rank error tolerance."""

from itertools import product

from barloom.columns import FEATURES
from barloom.operators.distributions import PERCENTILE_LEVELS
from barloom.plans import indicators, indicators_sql, training_data, training_data_sql
from tests.comparing import run_sql


def assert_is_quantile(values, estimate, level, tolerance):
    assert (values < estimate - 1e-9).mean() <= level + tolerance
    assert (values <= estimate + 1e-9).mean() >= level - tolerance


def test_yearly_change_quantiles(spark, supplied):
    data_dir = str(supplied / "sf0.01")
    changes_pdf = run_sql(indicators_sql.DAILY_CHANGES, data_dir).to_pandas().dropna()
    changes_by_year = changes_pdf["daily_change_percent"].groupby(
        [day.year for day in changes_pdf["bar_date"]]
    )
    estimates = indicators.change_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(changes_by_year) * len(PERCENTILE_LEVELS)
    for row in estimates:
        values = changes_by_year.get_group(row.year)
        assert row.n_changes == len(values)
        assert_is_quantile(values, row.change_percent, row.percent_level / 100, 0.001)


def test_feature_cut_points(spark, supplied):
    data_dir = str(supplied / "sf0.01")
    train_pdf = (
        run_sql(training_data_sql.SCALED_FEATURES, data_dir)
        .to_pandas()
        .query("not is_test")
    )
    cut_points = training_data.feature_quantile_bins(spark, data_dir).collect()
    assert sorted(row[:2] for row in cut_points) == sorted(
        product(FEATURES, range(1, 32))
    )
    for row in cut_points:
        assert row.n_rows == len(train_pdf)
        assert_is_quantile(
            train_pdf[row.feature], row.cut_value, row.cut_no / 32, 0.001
        )
