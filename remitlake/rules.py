"""Business rules and thresholds for the lake, defined as constants."""

from dataclasses import dataclass

# Required fields of a live payment. The order determines which missing field is reported first.
REQUIRED_FIELDS = (
    "transaction_id",
    "timestamp",
    "sender_bank_code",
    "sender_upi_id",
    "merchant_upi_id",
    "merchant_category_code",
    "amount",
    "currency",
    "upi_app",
    "status",
)

# The accepted currency, the maximum payment amount and the high-value threshold, in rupees.
CURRENCY = "INR"
MAX_AMOUNT = 200_000
HIGH_VALUE_AMOUNT = 10_000

# Amount buckets with their inclusive upper bounds, and the bucket for anything above them.
AMOUNT_BUCKETS = (
    ("micro", 100),
    ("small", 500),
    ("medium", 2_000),
    ("large", HIGH_VALUE_AMOUNT),
)
TOP_AMOUNT_BUCKET = "high_value"

# Risk tiers with the fraud score they must exceed, and the tier for lower or missing scores.
RISK_TIERS = (("high_risk", 5.0), ("medium_risk", 2.0))
LOWEST_RISK_TIER = "low_risk"

# The default hour for a payment whose timestamp has no "T" separator.
ASSUMED_HOUR = 12

# Card export settings: the base year for time offsets, the source tag and the lines per chunk.
CARD_YEAR = 2024
CARD_DATA_SOURCE = "creditcard_kaggle"
CARD_CHUNK_SIZE = 10_000

# The delivery attempt on which an unparsable message is dead-lettered.
MAX_RECEIVE_COUNT = 3

# The maximum difference between event time and arrival time, in seconds, for a payment to be on time.
ON_TIME_TOLERANCE_S = 600

# The fraud reason for a payment that its producer labelled as fraud.
LABELLED_FRAUD_REASON = "Fraud flag set by simulator"


@dataclass(frozen=True)
class VelocityRule:
    """Flags a payment that brings its sender's count within `window_s` seconds to `threshold` or more."""

    window_s: int = 300
    threshold: int = 5

    def __post_init__(self) -> None:
        if self.window_s < 1 or self.threshold < 1:
            raise ValueError(f"window and threshold must be positive: {self}")

    @property
    def reason_format(self) -> str:
        """The format string for the fraud reason, with a `%d` placeholder for the count."""
        return f"Velocity fraud: %d in {self.window_s / 60:g} mins"


VELOCITY_RULE = VelocityRule()
