"""Market signal analytics on Spark: from raw price bars to indicators, models and backtests."""

__version__ = "0.1.0"
