"""Column names, class codes and model names shared by every job."""

HOLD, SELL, BUY = 0, 1, 2
SIGNAL_CLASSES = (HOLD, SELL, BUY)
CLASS_LABELS = ("Hold", "Sell", "Buy")
PROBABILITY_COLUMNS = ("p_hold", "p_sell", "p_buy")

BAR_KEY = ("symbol", "bar_date")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
OHLCV = (*PRICE_COLUMNS, "volume")

PRICE_METRICS = (
    "highest_price_period",
    "lowest_price_period",
    "price_range",
    "typical_price",
)

# Indicator columns, in the order used by the feature table and the dashboard report.
INDICATORS = (
    "rsi",
    "macd",
    "macd_signal",
    "macd_histogram",
    "sma_20",
    "sma_50",
    "ema_12",
    "ema_26",
    "stoch_k",
    "stoch_d",
    "bb_upper",
    "bb_middle",
    "bb_lower",
    "bb_width",
    "bb_percent",
    "ichimoku_tenkan",
    "ichimoku_kijun",
    "ichimoku_senkou_a",
    "ichimoku_senkou_b",
    "stddev",
    "volume_sma",
    "volume_ratio",
    "daily_return",
    "daily_change_percent",
    "atr",
    "high_low_ratio",
    "close_open_ratio",
)

# Excluded from model features: the raw volume level, and price changes that could leak the label.
NON_FEATURE_INDICATORS = ("volume_sma", "daily_return", "daily_change_percent")
FEATURES = tuple(name for name in INDICATORS if name not in NON_FEATURE_INDICATORS)

# The order of the models breaks ties in accuracy.
BASE_MODELS = ("random_forest", "decision_tree", "gradient_boosting", "knn", "adaboost")
ENSEMBLE = "ensemble"
MODELS = (*BASE_MODELS, ENSEMBLE)

SEED = 42
