"""Constants of the scoring model and of the table contracts."""

HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Trailing feature and rule windows, in milliseconds.
WINDOW_1H_MS = HOUR_MS
WINDOW_24H_MS = DAY_MS
WINDOW_7D_MS = 7 * DAY_MS
WINDOW_30D_MS = 30 * DAY_MS
GEO_WINDOW_MS = 30 * 60 * 1000
SMALL_LARGE_WINDOW_MS = 5 * 60 * 1000

# Core rules: (name, weight), in the order they are listed in rules_triggered.
RULE_NEW_DEVICE_HIGH_VALUE = "NEW_DEVICE_HIGH_VALUE"
RULE_NEW_ACCOUNT_HIGH_VALUE = "NEW_ACCOUNT_HIGH_VALUE"
RULE_CROSS_BORDER = "CROSS_BORDER"
# History rules appended after the core ones in the extended rule set.
RULE_VELOCITY = "VELOCITY"
RULE_AMOUNT_ANOMALY = "AMOUNT_ANOMALY"
RULE_GEO_IMPOSSIBLE = "GEO_IMPOSSIBLE"
RULE_SMALL_LARGE = "SMALL_LARGE"
RULE_ACCOUNT_TAKEOVER = "ACCOUNT_TAKEOVER"

CORE_RULE_WEIGHTS = {
    RULE_NEW_DEVICE_HIGH_VALUE: "0.3",
    RULE_NEW_ACCOUNT_HIGH_VALUE: "0.2",
    RULE_CROSS_BORDER: "0.1",
}
HISTORY_RULE_WEIGHTS = {
    RULE_VELOCITY: "0.4",
    RULE_AMOUNT_ANOMALY: "0.3",
    RULE_GEO_IMPOSSIBLE: "0.4",
    RULE_SMALL_LARGE: "0.5",
    RULE_ACCOUNT_TAKEOVER: "0.5",
}

# Rule thresholds in US dollars.
NEW_DEVICE_MIN_USD = 200
NEW_ACCOUNT_MIN_USD = 100
NEW_ACCOUNT_MAX_AGE_DAYS = 7
ANOMALY_FACTOR = 3
SMALL_MAX_USD = 10
LARGE_MIN_USD = 500
TAKEOVER_MIN_USD = 500
VELOCITY_LIMIT = 10
# Thresholds of the history rules, by the flag that each rule reads.
HISTORY_THRESHOLDS = {
    "velocity": {"limit": VELOCITY_LIMIT},
    "amount_anomaly": {"factor": ANOMALY_FACTOR},
    "geo_impossible": {"window_ms": GEO_WINDOW_MS},
    "small_then_large": {"small_max_usd": SMALL_MAX_USD, "large_min_usd": LARGE_MIN_USD,
                         "window_ms": SMALL_LARGE_WINDOW_MS},
    "account_takeover": {"min_usd": TAKEOVER_MIN_USD},
}

# Score bands: upper bound (exclusive) -> (risk level, decision); the rest is CRITICAL/DECLINE.
SCORE_BANDS = [
    ("0.25", "LOW", "APPROVE"),
    ("0.5", "MEDIUM", "CHALLENGE"),
    ("0.75", "HIGH", "REVIEW"),
]
TOP_BAND = ("CRITICAL", "DECLINE")
HIGH_RISK_LEVELS = ("HIGH", "CRITICAL")

# Enumerations of the transaction record.
CURRENCIES = ("THB", "IDR", "PHP", "SGD", "USD", "KHR", "MYR", "VND")
PAYMENT_RAILS = (
    "PROMPTPAY", "QRIS", "GCASH", "PAYMAYA", "PAYNOW", "KHQR", "DUITNOW",
    "CARD", "BANK_TRANSFER", "WALLET_TRANSFER",
)
TRANSACTION_TYPES = (
    "PAYMENT", "P2P_TRANSFER", "MERCHANT_PAYMENT", "BILL_PAYMENT", "TOP_UP",
    "WITHDRAWAL", "REMITTANCE", "QR_PAYMENT",
)
DEVICE_TYPES = ("MOBILE_APP", "WEB", "POS", "ATM", "API")
RISK_LEVELS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
DECISIONS = ("APPROVE", "REVIEW", "DECLINE", "CHALLENGE")

# Required transaction fields, in schema order.
REQUIRED_FIELDS = (
    "transaction_id", "user_id", "amount", "currency", "payment_rail",
    "transaction_type", "device_id", "device_type", "country_code",
    "account_age_days", "timestamp", "event_time",
)
ENUM_FIELDS = (
    ("currency", CURRENCIES),
    ("payment_rail", PAYMENT_RAILS),
    ("transaction_type", TRANSACTION_TYPES),
    ("device_type", DEVICE_TYPES),
)
# Fields a topic record must carry for the record to be usable at all.
MESSAGE_REQUIRED_FIELDS = ("transaction_id", "user_id", "amount", "event_time")

# Column length limits of the audit table.
AUDIT_LENGTH_LIMITS = (
    ("transaction_id", 64), ("user_id", 64), ("currency", 3), ("payment_rail", 32),
    ("country_code", 2), ("risk_level", 16), ("decision", 16), ("model_version", 32),
)

# Defaults of the batch jobs: the end of the archive, in UTC.
DEFAULT_AS_OF = "2026-06-01 00:00:00"
DEFAULT_SCORED_AT_MS = 1_780_272_000_000
DEFAULT_SPLIT_MS = 1_779_408_000_000
DEFAULT_MODEL_VERSION = "rules-v1"
DEFAULT_RULE_VERSION = "v1"
WATERMARK_DELAY = "5 seconds"
WATERMARK_DELAY_MS = 5000
