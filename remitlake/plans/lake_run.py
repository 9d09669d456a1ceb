"""End-to-end pipeline run, from the sources to the catalog, resumable by stage."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import rules
from remitlake.functions.measures import row_count
from remitlake.plans.card_load import load_card_export
from remitlake.plans.gold import silver_to_gold
from remitlake.plans.silver import bronze_to_silver
from remitlake.schemas import INT, LONG, STRING, TIMESTAMP, build_schema
from remitlake.sources.audit import one_row, record_run
from remitlake.sources.catalog import LakeCatalog
from remitlake.sources.layout import Lake
from remitlake.sources.queue import read_queue_stream
from remitlake.sources.tables import append_missing_rows, read_table_or_empty
from remitlake.streaming.ingest import bronze_store, read_routes, start_ingest

_STAGE_RESULT = build_schema(
    attempt=INT,
    stage=STRING,
    status=STRING,
    rows_read=LONG,
    rows_written=LONG,
    error_text=STRING,
)
RUN_TABLE = build_schema(_STAGE_RESULT, run_id=STRING, finished_at=TIMESTAMP)
FAILURE_NOTICES = build_schema(
    subject=STRING, run_id=STRING, attempt=INT, stage=STRING, error_text=STRING
)

# A callable that runs one stage and returns (rows_read, rows_written).
Stage = Callable[[], tuple[int, int]]


@dataclass(frozen=True)
class LakeRun:
    """A pipeline run over a queue directory and a card export. Every stage is safe to retry."""

    spark: SparkSession
    queue_path: str
    export_path: str
    banks: DataFrame
    lake: Lake
    catalog_prefix: str = "payments"
    chunk_size: int = rules.CARD_CHUNK_SIZE
    multiline_export: bool = False
    max_queue_files: int | None = None

    def execute(self, run_id: str) -> DataFrame:
        """Run the unfinished stages of `run_id` as a new attempt and return the run's history.

        If a stage fails, its error is recorded and a notification is queued for operations. The error is
        then re-raised, so downstream stages do not run.
        """
        stages: dict[str, Stage] = {
            "ingest": self._ingest,
            "history": self._load_cards,
            "silver": self._build_silver,
            "gold": self._build_gold,
            "catalog": self._register,
        }
        previous_attempts = self.history(run_id).collect()
        if any(row.status == "failed" for row in previous_attempts):
            self._give_notice(run_id)
        completed_stages = {
            row.stage for row in previous_attempts if row.status == "succeeded"
        }
        attempt = max((row.attempt for row in previous_attempts), default=0) + 1
        for name, stage in stages.items():
            if name not in completed_stages:
                self._attempt(run_id, attempt, name, stage)
        return self.history(run_id)

    def history(self, run_id: str) -> DataFrame:
        """Return each stage attempt of a run, with its status and either its row counts or its error."""
        runs = read_table_or_empty(self.spark, self.lake.audit("lake_runs"), RUN_TABLE)
        return runs.filter(F.col("run_id") == run_id)

    def history_with_notices(self, run_id: str) -> DataFrame:
        """Return the run history with each attempt's notification count (`notices`) and error text from the outbox."""
        join_keys = ["run_id", "attempt", "stage"]
        notices = read_table_or_empty(
            self.spark, self.lake.outbox("run_failures"), FAILURE_NOTICES
        ).groupBy(join_keys)
        notice_counts = notices.agg(
            row_count().alias("notices"), F.max("error_text").alias("error_text")
        )
        return (
            self.history(run_id)
            .drop("error_text")
            .join(notice_counts, join_keys, "left")
            .fillna({"notices": 0})
        )

    def _attempt(self, run_id: str, attempt: int, name: str, stage: Stage) -> None:
        def record_outcome(**outcome: object) -> None:
            row = one_row(self.spark, attempt=attempt, stage=name, **outcome).to(
                _STAGE_RESULT
            )
            record_run(row, self.lake.audit("lake_runs"), run_id)

        try:
            rows_read, rows_written = stage()
        except Exception as error:
            record_outcome(
                status="failed", error_text=f"{type(error).__name__}: {error}"
            )
            self._give_notice(run_id)
            raise
        record_outcome(
            status="succeeded", rows_read=rows_read, rows_written=rows_written
        )

    def _give_notice(self, run_id: str) -> None:
        """Append an outbox notification for each recorded failure that does not have one yet."""
        subject = F.format_string(
            "Lake run %s failed at stage %s, attempt %d", "run_id", "stage", "attempt"
        )
        failures = (
            self.history(run_id)
            .filter(F.col("status") == "failed")
            .withColumn("subject", subject)
        )
        append_missing_rows(
            failures.select(FAILURE_NOTICES.names),
            self.lake.outbox("run_failures"),
            "subject",
        )

    def _ingest(self) -> tuple[int, int]:
        """Ingest the queue; return counts of all deliveries since the stream began and live records now in Bronze."""
        deliveries = read_queue_stream(
            self.spark, self.queue_path, self.max_queue_files
        )
        start_ingest(deliveries, self.banks, self.lake).awaitTermination()
        return (
            read_routes(self.spark, self.lake).count(),
            bronze_store(self.spark, self.lake).read().count(),
        )

    def _load_cards(self) -> tuple[int, int]:
        summary = load_card_export(
            self.spark,
            self.export_path,
            self.lake,
            self.chunk_size,
            multiline=self.multiline_export,
        )
        return summary.select("lines_read", "records").first()

    def _build_silver(self) -> tuple[int, int]:
        lake = self.lake
        summary = bronze_to_silver(
            self.spark,
            lake.bronze,
            lake.silver,
            lake.audit("silver"),
            lake.corrupt_lines,
        )
        return summary.select("records_read", "silver_rows").first()

    def _build_gold(self) -> tuple[int, int]:
        summary = silver_to_gold(
            self.spark, self.lake.silver, self.lake.gold, self.lake.audit("gold")
        )
        return summary.agg(F.max("silver_rows"), F.sum("row_count")).first()

    def _register(self) -> tuple[int, int]:
        """Register the catalog tables. No rows are read, so the table count is reported as rows written."""
        return 0, len(
            LakeCatalog(self.spark, self.lake, self.catalog_prefix).register()
        )
