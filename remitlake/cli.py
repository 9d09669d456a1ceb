"""Command-line interface with one subcommand per job, each operating on the data lake rooted at `--lake`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import rules
from remitlake.models.payments import train_live_model
from remitlake.plans import (
    card_load,
    compaction,
    gold,
    merge,
    notices,
    redrive,
    silver,
    warehouse,
)
from remitlake.plans.audit_trail import audit_lake
from remitlake.plans.bank_history import apply_bank_list
from remitlake.plans.fraud_import import import_fraud_store
from remitlake.plans.lake_run import LakeRun
from remitlake.queries import bronze as bronze_queries
from remitlake.queries import gold as gold_queries
from remitlake.queries import queue as queue_queries
from remitlake.queries import risk as risk_queries
from remitlake.queries import silver as silver_queries
from remitlake.reports.business import daily_statement
from remitlake.reports.stored import REPORTS, Layers
from remitlake.session import build_session
from remitlake.sources.audit import new_run_id
from remitlake.sources.bronze import parsed_bronze, read_lines
from remitlake.sources.cards import parsed_card_export
from remitlake.sources.catalog import LakeCatalog
from remitlake.sources.dimensions import read_banks, read_categories, read_dated_banks
from remitlake.sources.layout import Lake
from remitlake.sources.queue import read_queue, read_queue_stream
from remitlake.sources.silver import SilverTable, restore_partition_bank
from remitlake.streaming import (
    event_velocity,
    ingest,
    monitors,
    payments,
    scoring,
    silver_upsert,
)

Arguments = argparse.Namespace
Action = Callable[[SparkSession, Arguments], DataFrame | None]

_LIVE_MODEL = "live_fraud"
_QUEUE_JOBS = (
    "ingest",
    "dedup",
    "velocity",
    "bank-failures",
    "app-share",
    "rejections",
    "scoring",
)

_QUERIES = {
    name: function
    for module in (
        bronze_queries,
        silver_queries,
        gold_queries,
        queue_queries,
        risk_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_OPTIONS = {
    "--lake": {"type": Lake, "required": True, "help": "the root folder of the lake"},
    "--queue": {
        "required": True,
        "help": "the folder in which Parquet files of deliveries appear",
    },
    "--export": {"required": True, "help": "the CSV file or folder of the card export"},
    "--files": {"required": True, "help": "a folder of new Bronze files"},
    "--store": {
        "required": True,
        "help": "an existing store of fraud alerts, as YYYY/MM/DD/ID.json files",
    },
    "--list": {
        "required": True,
        "help": "Parquet path, .csv path or JDBC URL of all banks, with an effective_date",
    },
    "--into": {
        "required": True,
        "help": "the folder for the compacted copy: a new one, or an earlier copy",
    },
    "--extracts": {
        "required": True,
        "help": "a folder with one NAME.parquet per input table",
    },
    "--banks": {
        "help": "Parquet path, .csv path or JDBC URL of the banks (default: the member banks)"
    },
    "--categories": {
        "help": "Parquet path, .csv path or JDBC URL of the merchant categories"
    },
    "--interval": {
        "help": 'keep running, with a batch every such time, e.g. "1 minute" (default: catch up and stop)'
    },
    "--max-files": {"type": int, "help": "the most files in one micro-batch"},
    "--allow-disorder": {
        "action": "store_true",
        "help": "let the ingest go on past deliveries that are out of order",
    },
    "--window": {
        "type": int,
        "default": rules.VELOCITY_RULE.window_s,
        "help": "the velocity window in seconds",
    },
    "--threshold": {
        "type": int,
        "default": rules.VELOCITY_RULE.threshold,
        "help": "the velocity count that flags",
    },
    "--chunk-size": {
        "type": int,
        "default": rules.CARD_CHUNK_SIZE,
        "help": "lines per chunk",
    },
    "--name": {
        "default": "cards",
        "help": "the name of the load; a rerun replaces the load of that name",
    },
    "--multiline": {
        "action": "store_true",
        "help": "quoted CSV cells may hold line breaks",
    },
    "--year": {"type": int, "required": True},
    "--month": {"type": int, "required": True},
    "--run-id": {"help": "give the id of an unfinished run to continue it"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
    "job": {"choices": _QUEUE_JOBS},
    "report": {
        "choices": list(REPORTS),
        "metavar": "report",
        "help": "one of: %(choices)s",
    },
    "query": {
        "choices": list(_QUERIES),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "statement": {
        "help": "SQL over payments_bronze.bronze, payments_silver.silver and payments_gold.metric_NAME"
    },
}

_COMMANDS: dict[str, tuple[Action, list[str]]] = {}


def _register_command(usage: str) -> Callable[[Action], Action]:
    """Return a decorator that registers a subcommand. `usage` is the command name followed by its options."""
    name, *options = usage.split()

    def register(action: Action) -> Action:
        _COMMANDS[name] = action, options
        return action

    return register


def _build_layers(spark: SparkSession, args: Arguments) -> Layers:
    return Layers(
        spark,
        args.lake,
        read_banks(spark, args.banks),
        read_categories(spark, args.categories),
    )


@_register_command(
    "run --lake --queue --export --banks --chunk-size --multiline --max-files --run-id"
)
def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the full pipeline: ingest, card load, Silver, Gold and catalog."""
    options = {
        "chunk_size": args.chunk_size,
        "multiline_export": args.multiline,
        "max_queue_files": args.max_files,
    }
    run_id = args.run_id or new_run_id()
    print(f"run id: {run_id}", flush=True)
    return LakeRun(
        spark,
        args.queue,
        args.export,
        read_banks(spark, args.banks),
        args.lake,
        **options,
    ).execute(run_id)


@_register_command(
    "stream job --lake --queue --banks --interval --max-files --window --threshold --allow-disorder"
)
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the payment queue."""
    rule = rules.VelocityRule(args.window, args.threshold)
    start_stream = {
        "ingest": partial(
            ingest.start_ingest, rule=rule, allow_disorder=args.allow_disorder
        ),
        "dedup": payments.start_dedup,
        "velocity": partial(event_velocity.start_event_velocity, rule=rule),
        "bank-failures": monitors.start_bank_failures,
        "app-share": monitors.start_app_share,
        "rejections": monitors.start_reject_monitor,
        "scoring": partial(
            scoring.start_scoring, model_path=args.lake.model(_LIVE_MODEL)
        ),
    }[args.job]
    deliveries_df = read_queue_stream(spark, args.queue, args.max_files)
    start_stream(
        deliveries_df,
        read_banks(spark, args.banks),
        lake=args.lake,
        interval=args.interval,
    ).awaitTermination()


@_register_command("dead-letters --lake --queue")
def _dead_letters(spark: SparkSession, args: Arguments) -> DataFrame:
    """Dead-letter messages that failed to parse on their final delivery attempt."""
    return notices.store_dead_letters(read_queue(spark, args.queue), args.lake)


@_register_command("redrive --lake --queue --banks --window --threshold")
def _redrive(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reprocess quarantined deliveries that now pass validation, and count them by route."""
    rule = rules.VelocityRule(args.window, args.threshold)
    ledger_df = redrive.redrive_quarantine(
        read_queue(spark, args.queue), read_banks(spark, args.banks), args.lake, rule
    )
    return (
        ledger_df.groupBy("redrive", "route")
        .count()
        .orderBy(F.desc("redrive"), "route")
    )


@_register_command("load-cards --lake --export --chunk-size --name --multiline")
def _load_cards(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a card export into Bronze."""
    return card_load.load_card_export(
        spark, args.export, args.lake, args.chunk_size, args.name, args.multiline
    )


@_register_command("import-alerts --lake --store")
def _import_alerts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import an existing fraud alert store."""
    return import_fraud_store(spark, args.store, args.lake)


@_register_command(
    "audit --lake --queue --export --banks --chunk-size --multiline --output"
)
def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reconcile every delivery and card export line against the stored layers, and list discrepancies."""
    queue_df = read_queue(spark, args.queue)
    banks_df = read_banks(spark, args.banks)
    with parsed_card_export(spark, args.export, args.multiline) as cards:
        return audit_lake(
            queue_df, cards, banks_df, args.lake, args.chunk_size
        ).disagreements


@_register_command("compact-bronze --lake --into")
def _compact_bronze(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a compacted copy of Bronze with fewer, larger files."""
    return compaction.compact_bronze(
        spark, args.lake.bronze, args.into, args.lake.quarantine("compacted_lines")
    )


@_register_command("silver --lake")
def _build_silver(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild Silver from all of Bronze."""
    lake = args.lake
    return silver.bronze_to_silver(
        spark, lake.bronze, lake.silver, lake.audit("silver"), lake.corrupt_lines
    )


@_register_command("rejects --lake")
def _rejects(spark: SparkSession, args: Arguments) -> DataFrame:
    """Quarantine Bronze records rejected from Silver, and count them by reason."""
    with parsed_bronze(spark, args.lake.bronze, args.lake.corrupt_lines) as (
        bronze_df,
        _,
    ):
        return (
            silver.quarantine_rejects(bronze_df, args.lake.quarantine("rejects"))
            .groupBy("reason")
            .count()
        )


@_register_command("merge --lake --files")
def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge new Bronze files into Silver."""
    quarantine_path = f"{args.lake.quarantine('merged_lines')}/run={new_run_id()}"
    merge.merge_lines(read_lines(spark, args.files), args.lake.silver, quarantine_path)


@_register_command("follow-bronze --lake --interval --max-files")
def _follow_bronze(spark: SparkSession, args: Arguments) -> None:
    """Upsert Bronze files into Silver as they arrive."""
    silver_upsert.start_silver_upsert(
        spark, args.lake, args.max_files, args.interval
    ).awaitTermination()


@_register_command("compact-silver --lake")
def _compact_silver(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact Silver partitions that have accumulated many small files from merges."""
    return merge.compact_silver(spark, args.lake.silver).filter(
        "files_after <> files_before"
    )


@_register_command("replay-month --lake --year --month")
def _replay_month(spark: SparkSession, args: Arguments) -> None:
    """Restore one month of Silver from Bronze."""
    with parsed_bronze(spark, args.lake.bronze, args.lake.corrupt_lines) as (
        bronze_df,
        _,
    ):
        silver.replay_month(bronze_df, args.lake.silver, args.year, args.month)


@_register_command("strict --lake --banks")
def _strict(spark: SparkSession, args: Arguments) -> None:
    """Write a copy of Silver that excludes unknown banks, foreign currencies and unparsable timestamps."""
    layers = _build_layers(spark, args)
    lake = args.lake
    silver.build_strict_silver(
        restore_partition_bank(layers.silver),
        layers.banks,
        lake.table("strict"),
        lake.quarantine("strict"),
    )


@_register_command("enrich --lake --banks --categories")
def _enrich(spark: SparkSession, args: Arguments) -> None:
    """Write a copy of Silver enriched with official bank and merchant category names."""
    layers = _build_layers(spark, args)
    silver.build_enriched_silver(
        restore_partition_bank(layers.silver),
        layers.banks,
        layers.categories,
        args.lake.table("enriched"),
    )


@_register_command("gold --lake")
def _build_gold(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the five Gold tables from Silver."""
    return gold.silver_to_gold(
        spark, args.lake.silver, args.lake.gold, args.lake.audit("gold")
    )


@_register_command("refresh-gold --lake")
def _refresh_gold(spark: SparkSession, args: Arguments) -> None:
    """Refresh Gold with the changes from Silver merges, replays and builds."""
    gold.refresh_gold(spark, args.lake.silver, args.lake.gold)


@_register_command("warehouse --lake --banks --categories")
def _load_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Load Silver into the star schema."""
    layers = _build_layers(spark, args)
    warehouse.load_star(
        layers.silver, layers.banks, layers.categories, args.lake.warehouse
    )


@_register_command("update-banks --lake --list")
def _update_banks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply a bank list to the warehouse's bank history table."""
    return apply_bank_list(read_dated_banks(spark, args.list), args.lake.bank_history)


@_register_command("train --lake")
def _train(spark: SparkSession, args: Arguments) -> None:
    """Train the model that the scoring stream uses."""
    train_live_model(_build_layers(spark, args).silver, args.lake.model(_LIVE_MODEL))


@_register_command("report report --lake --banks --categories --output")
def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a report on the stored layers."""
    return REPORTS[args.report](_build_layers(spark, args))


@_register_command("statement --lake --year --month --output")
def _statement(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build each bank's daily statement for one month, reading only that month of Silver."""
    return daily_statement(
        SilverTable(spark, args.lake.silver).read_month(args.year, args.month)
    )


@_register_command("sql statement --lake --output")
def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Register the lake's tables and run a SQL statement."""
    LakeCatalog(spark, args.lake).register()
    return spark.sql(args.statement)


@_register_command("query query --extracts --output")
def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run any job or report on a directory of extracts."""
    return _QUERIES[args.query](spark, args.extracts)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="remitlake", description=__doc__)
    parser.set_defaults(output=None, banks=None, categories=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show its result, or write it as Parquet if `--output` is set."""
    args = _build_parser().parse_args(argv)
    result_df = args.action(build_session(), args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)
