"""Command-line interface with one subcommand per job. A failed job exits with status 1."""

import inspect
import logging
import posixpath
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmart import catalog
from goalmart.analytics import queries as analytics_queries
from goalmart.errors import JobError
from goalmart.literacy import MUNICIPAL_RESULTS, MUNICIPAL_TARGETS, Source
from goalmart.models import queries as model_queries
from goalmart.monitoring import alerts, footprint, health
from goalmart.monitoring import queries as monitoring_queries
from goalmart.plans import daily, event_tables, gold, revisions
from goalmart.plans import queries as plan_queries
from goalmart.quality import acceptance, checks, profiling, suite
from goalmart.quality import queries as quality_queries
from goalmart.scratch import materialize
from goalmart.session import start_session
from goalmart.sources.csv_files import read_csv
from goalmart.sources.inbox import FolderInbox, Inbox, PackedInbox
from goalmart.sources.lake import Lake
from goalmart.status import ERROR, STATUSES
from goalmart.streaming import consumer, file_metrics, followers, scorecard
from goalmart.streaming import queries as streaming_queries
from goalmart.streaming.runner import finish

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 100


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `queries` modules, keyed by name."""
    modules = (
        plan_queries,
        quality_queries,
        analytics_queries,
        model_queries,
        monitoring_queries,
        streaming_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or start_session()


def _open_lake(args: Namespace) -> Lake:
    return Lake(_spark(), args.lake)


def _open_inbox(args: Namespace, processed_dir: str | None = None) -> Inbox:
    return (
        PackedInbox(_spark(), args.inbox)
        if args.packed
        else FolderInbox(_spark(), args.inbox, processed_dir)
    )


def _read_silver(lake: Lake, source: Source) -> DataFrame:
    return lake.read(catalog.SILVER[source.name])


def _get_trigger_interval(args: Namespace) -> str | None:
    return None if args.once else args.every


def _show_reports(*reports: DataFrame) -> None:
    for report in reports:
        report.show(_MAX_DISPLAY_ROWS, truncate=False)


def _daily(args: Namespace) -> None:
    """Run the daily batch pipeline from CSV ingestion to quality checks, or a range of its stages."""
    _show_reports(
        *daily.run_daily(
            _open_lake(args),
            args.sources,
            first=args.first,
            last=args.last,
            strict=args.strict,
        ).values()
    )


def _bronze(args: Namespace) -> None:
    """Ingest the CSV sources into Bronze."""
    _show_reports(
        *daily.run_daily(_open_lake(args), args.sources, last="bronze").values()
    )


def _publish_silver(args: Namespace) -> None:
    """Build Silver from Bronze."""
    _show_reports(
        *daily.run_daily(
            _open_lake(args), first="silver", last="silver", strict=args.strict
        ).values()
    )


def _gold(args: Namespace) -> None:
    """Build Gold from Silver."""
    _show_reports(
        *daily.run_daily(_open_lake(args), first="gold", last="gold").values()
    )


def _quality(args: Namespace) -> None:
    """Run quality checks on the Bronze tables and report the columns, values and keys behind each warning."""
    lake = _open_lake(args)
    _show_reports(suite.bronze_findings(lake, args.null_limit))
    _show_reports(
        suite.summarize_report(
            suite.run_quality_checks(lake, args.fail_on, args.null_limit), args.fail_on
        )
    )


def _accept(args: Namespace) -> None:
    """Run acceptance checks on the stored Bronze, Silver and Gold tables."""
    _show_reports(acceptance.run_acceptance(_open_lake(args)))


def _profile(args: Namespace) -> None:
    """Infer the schema of a new CSV source and profile its data."""
    typed_df = profiling.with_inferred_types(
        materialize(read_csv(_spark(), args.csv), "source")
    )
    tables = {posixpath.basename(args.csv): typed_df}
    _show_reports(
        profiling.profile_tables(tables),
        checks.null_report(typed_df, 0),
        checks.duplicate_report(typed_df),
    )
    numeric_columns = [name for name, dtype in typed_df.dtypes if dtype != "string"]
    if numeric_columns:
        _show_reports(profiling.numeric_summary(tables, numeric_columns))


def _review(args: Namespace) -> None:
    """Preview the largest changes that CSV deliveries would make to the stored rates (dry run)."""
    changes_df = revisions.review_deliveries(
        _read_silver(_open_lake(args), MUNICIPAL_RESULTS),
        _open_inbox(args).files(),
        args.limit,
    )
    _show_reports(
        changes_df.where("needs_review").orderBy(
            F.abs("rate_change").desc_nulls_first()
        )
    )


def _deliveries(args: Namespace) -> None:
    """Validate CSV deliveries, ingest them into Bronze, merge them into Silver and refresh the affected Gold rows."""
    lake = _open_lake(args)
    _show_reports(
        revisions.run_deliveries(lake, _open_inbox(args).files())
        .groupBy("status")
        .count()
    )
    if lake.exists(catalog.MUNICIPAL_SCORECARD):
        gold.refresh_scorecard(lake)


def _backfill(args: Namespace) -> None:
    """Rebuild one year of the municipal Gold table from Silver."""
    gold.rebuild_year(_open_lake(args), args.year)


def _compact(args: Namespace) -> None:
    """Deduplicate the Bronze events and compact them into daily partitions."""
    _show_reports(
        event_tables.run_compaction(_open_lake(args)).orderBy(
            "event_date", ascending=False
        )
    )


def _fold_events(args: Namespace) -> None:
    """Update the current targets, the target history and the hybrid scorecard from the events."""
    lake = _open_lake(args)
    events_df = event_tables.read_all_events(lake)
    results_df = _read_silver(lake, MUNICIPAL_RESULTS)
    targets_df = _read_silver(lake, MUNICIPAL_TARGETS)
    event_tables.apply_target_updates(lake, events_df, targets_df)
    lake.replace(catalog.TARGET_HISTORY, event_tables.target_versions(events_df))
    lake.replace(
        catalog.HYBRID_SCORECARD,
        event_tables.current_scorecard(results_df, targets_df, events_df),
    )


def _consume(args: Namespace) -> None:
    """Ingest JSON event files from an inbox into Bronze."""
    consumer.run_consumer(
        _open_lake(args), _open_inbox(args, args.processed), _get_trigger_interval(args)
    )


def _stream(args: Namespace) -> None:
    """Stream JSON event files from an inbox through Bronze and Silver into the live scorecard."""
    scorecard.run_inbox_to_scorecard(
        _open_lake(args), _open_inbox(args, args.processed), _get_trigger_interval(args)
    )


def _follow(args: Namespace) -> None:
    """Run the streaming queries downstream of the Bronze events and the file archive."""
    lake = _open_lake(args)
    trigger_interval = _get_trigger_interval(args)
    events_df = lake.stream(catalog.EVENTS)
    files_df = lake.stream(catalog.EVENT_ARCHIVE)
    registry_df = lake.spark.read.parquet(args.register)
    silver_queries = followers.start_silver_events(lake, events_df, trigger_interval)
    if args.once:
        finish(*silver_queries)
    finish(
        *silver_queries,
        followers.start_latest_rates(lake, events_df, trigger_interval),
        followers.start_hourly_activity(lake, events_df, trigger_interval),
        followers.start_moving_means(
            lake,
            followers.read_silver_event_stream(lake),
            registry_df,
            trigger_interval,
        ),
        followers.start_target_alerts(
            lake, followers.read_silver_event_stream(lake), trigger_interval
        ),
        file_metrics.start_key_tracking(lake, files_df, trigger_interval),
        file_metrics.start_poll_metrics(lake, files_df, trigger_interval),
    )


def _health(args: Namespace) -> None:
    """Run health checks on the lake and the event inbox."""
    report = health.inspect_lake(
        _open_lake(args),
        _open_inbox(args, args.processed),
        args.at,
        max_age_hours=args.max_age,
    )
    _show_reports(report.details(), report.summary())


def _audit(args: Namespace) -> None:
    """Compare each source's storage size and row count between CSV and Bronze."""
    if args.sources is None:
        raise JobError("the audit needs a source folder")
    _show_reports(footprint.audit_storage(_open_lake(args), args.sources))


def _query(args: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    result_df = get_named_queries()[args.name](_spark(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show_reports(result_df)


def _list(args: Namespace) -> None:
    """List the named queries."""
    for name, function in get_named_queries().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


_ARGUMENTS = {
    "--lake": {"required": True, "help": "root folder or URI of the lake"},
    "--sources": {"help": "folder of the five CSV sources"},
    "--strict": {
        "action": "store_true",
        "help": "fail on unfit rows instead of quarantining them",
    },
    "--first": {
        "choices": daily.STAGES,
        "default": daily.STAGES[0],
        "help": "stage to start at",
    },
    "--last": {
        "choices": daily.STAGES,
        "default": daily.STAGES[-1],
        "help": "stage to end with",
    },
    "--fail-on": {
        "nargs": "+",
        "choices": STATUSES,
        "default": [ERROR],
        "help": "statuses that fail the run",
    },
    "--null-limit": {
        "type": float,
        "default": checks.NULL_LIMIT_PCT,
        "help": "percent of nulls allowed in a column",
    },
    "--year": {"type": int, "required": True, "help": "year to rebuild"},
    "--inbox": {"required": True, "help": "folder of incoming files"},
    "--packed": {
        "action": "store_true",
        "help": "the inbox is a Parquet table with one row per file",
    },
    "--processed": {"help": "folder for consumed files, by default beside the inbox"},
    "--every": {"default": consumer.POLL_INTERVAL, "help": "time between batches"},
    "--once": {"action": "store_true", "help": "work off what has arrived and end"},
    "--register": {"required": True, "help": "Parquet table of the municipalities"},
    "--at": {
        "type": datetime.fromisoformat,
        "help": "time of the check, by default now",
    },
    "--max-age": {
        "type": float,
        "default": alerts.MAX_AGE_HOURS,
        "help": "hours a table may go unwritten",
    },
    "--limit": {
        "type": float,
        "default": revisions.REVIEW_THRESHOLD,
        "help": "points of change that need no review",
    },
    "--data": {"required": True, "help": "folder of <table>.parquet inputs"},
    "--output": {
        "help": "new folder for the whole result; without it the first rows are shown"
    },
    "csv": {"help": "a CSV file, or a folder of files with one header"},
    "name": {
        "choices": list(get_named_queries()),
        "metavar": "name",
        "help": "one of the names that `list` prints",
    },
}

_COMMANDS = {
    "daily": (_daily, "--lake", "--sources", "--strict", "--first", "--last"),
    "bronze": (_bronze, "--lake", "--sources"),
    "silver": (_publish_silver, "--lake", "--strict"),
    "gold": (_gold, "--lake"),
    "quality": (_quality, "--lake", "--fail-on", "--null-limit"),
    "accept": (_accept, "--lake"),
    "profile": (_profile, "csv"),
    "review": (_review, "--lake", "--inbox", "--packed", "--limit"),
    "deliveries": (_deliveries, "--lake", "--inbox", "--packed"),
    "backfill": (_backfill, "--lake", "--year"),
    "consume": (
        _consume,
        "--lake",
        "--inbox",
        "--packed",
        "--processed",
        "--every",
        "--once",
    ),
    "stream": (
        _stream,
        "--lake",
        "--inbox",
        "--packed",
        "--processed",
        "--every",
        "--once",
    ),
    "follow": (_follow, "--lake", "--register", "--every", "--once"),
    "fold-events": (_fold_events, "--lake"),
    "compact": (_compact, "--lake"),
    "health": (
        _health,
        "--lake",
        "--inbox",
        "--packed",
        "--processed",
        "--at",
        "--max-age",
    ),
    "audit": (_audit, "--lake", "--sources"),
    "query": (_query, "name", "--data", "--output"),
    "list": (_list,),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="goalmart", description="Track literacy results against yearly targets."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s: %(message)s")
    logging.getLogger("goalmart").setLevel(logging.INFO)
    try:
        args.run(args)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0
