"""Reference SQL for validating queries that return exact results."""

from remitlake.queries import gold, queue, silver

# Run timestamps, identifiers, file counts and serialized payloads, which other tests cover.
NONDETERMINISTIC_COLUMNS = (
    "processed_timestamp",
    "created_at",
    "run_id",
    "finished_at",
    "output_files",
    "files_before",
    "files_after",
    "payload",
    "bank_key",
    "merchant_key",
)
