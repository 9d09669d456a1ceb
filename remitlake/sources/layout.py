"""Directory layout of the data lake."""

from dataclasses import dataclass

# File extensions for JSON Lines files.
PLAIN_JSON, GZIPPED_JSON = ".json", ".json.gz"


@dataclass(frozen=True)
class Lake:
    """Storage paths for a lake on any file system that Spark can write to.

    `json_suffix` controls whether new Bronze and fraud alert files are compressed. Readers always accept both formats.
    """

    root: str
    json_suffix: str = PLAIN_JSON

    @property
    def bronze(self) -> str:
        """Path to raw payments, stored as JSON Lines partitioned by day."""
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        """Path to deduplicated, typed payments, stored as Parquet partitioned by year, month and bank."""
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        """Path to the metric tables, each in its own `metric=NAME` directory."""
        return f"{self.root}/gold"

    @property
    def fraud_alerts(self) -> str:
        """Path to flagged live payments, stored as JSON Lines partitioned by day."""
        return f"{self.root}/fraud-alerts"

    @property
    def dead_letters(self) -> str:
        """Path to messages that failed to parse on their final delivery attempt."""
        return f"{self.root}/dead-letters"

    @property
    def live_dead_letters(self) -> str:
        """Path to dead letters written by streaming ingestion, each with its final failed delivery."""
        return f"{self.root}/live-dead-letters"

    @property
    def corrupt_lines(self) -> str:
        """Path to the lines that were not valid JSON objects in the latest full scan of Bronze."""
        return self.quarantine("corrupt_lines")

    @property
    def bank_history(self) -> str:
        """Path to the full version history of the warehouse's bank dimension."""
        return f"{self.warehouse}/dim_bank_history"

    @property
    def warehouse(self) -> str:
        """Path to the star schema tables."""
        return f"{self.root}/warehouse"

    def table(self, name: str) -> str:
        """Return the path to a derived table outside Bronze, Silver and Gold."""
        return f"{self.root}/tables/{name}"

    def quarantine(self, name: str) -> str:
        """Return the path to input quarantined by a job."""
        return f"{self.root}/quarantine/{name}"

    def outbox(self, name: str) -> str:
        """Return the path to outgoing messages awaiting delivery."""
        return f"{self.root}/outbox/{name}"

    def audit(self, name: str) -> str:
        """Return the path to the audit log of a job's reads and writes."""
        return f"{self.root}/audit/{name}"

    def model(self, name: str) -> str:
        """Return the path to a saved model."""
        return f"{self.root}/models/{name}"

    def state(self, job: str) -> str:
        """Return the path to the checkpoints and working files a job needs to resume."""
        return f"{self.root}/state/{job}"
