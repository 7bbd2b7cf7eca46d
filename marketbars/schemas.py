"""Column lists and constants shared by the jobs."""

# The seven fields of a candle as it travels in JSON, in wire order.
WIRE_FIELDS = ["timestamp", "symbol", "open", "high", "low", "close", "volume"]
PRICE_FIELDS = ["open", "high", "low", "close"]
NUMBER_FIELDS = ["open", "high", "low", "close", "volume"]

# Typed candle columns.
CANDLE_COLUMNS = ["ts", "symbol", "open", "high", "low", "close", "volume"]

# The model's features, in model order. The close itself is not a feature.
FEATURES = [
    "open", "high", "low", "volume",
    "price_change", "price_change_pct",
    "ma_5", "ma_10", "ma_20",
    "volatility", "hl_spread", "oc_spread",
    "volume_ma", "volume_change",
]

# The ten indicators derived from a candle's history.
INDICATORS = [
    "price_change", "price_change_pct", "ma_5", "ma_10", "ma_20",
    "volatility", "hl_spread", "oc_spread", "volume_ma", "volume_change",
]

# Bar interval codes (case matters: 1m is a minute, 1M a month).
INTERVALS = ["1m", "5m", "15m", "30m", "1h", "4h", "1d", "1w", "1M"]

# Error texts that callers of the ingest and prediction services match on.
RANGE_ERROR = "Close price must be between low and high prices"
EMPTY_REQUEST_ERROR = "At least one OHLCV data point is required"
BAD_INDEX_ERROR = "Invalid data at index {}: close price must be between low and high"

# Five statistics of a batch of candles.
STAT_FIELDS = ["num_messages", "avg_close", "avg_volume", "price_range", "total_volume"]

# Default price and volume bounds of the optional bounds check.
MIN_PRICE = 0.00001
MAX_PRICE = 1000000.0
MIN_VOLUME = 0.0

# Signal thresholds on the expected change in percent.
STRONG_THRESHOLD = 1.0
WEAK_THRESHOLD = 0.3
