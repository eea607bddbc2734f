"""Build, check and query the sales warehouse."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.segments import MID_THRESHOLD
from salesmart.incremental import daily
from salesmart.incremental.fact import IncrementalFact
from salesmart.incremental.history import CustomerHistory
from salesmart.incremental.restatements import RevenueRestatements
from salesmart.incremental.tables import IncrementalTable, ReplaceByKeyTable
from salesmart.jobs import load, quality, quarantine, reporting
from salesmart.jobs.audit import AUDIT_TABLE, read_latest_run
from salesmart.operators.checks import row_counts
from salesmart.operators.rows import prepend_labels, union_all
from salesmart.plans.bronze import WARNINGS_TABLE, find_load_warnings
from salesmart.queries.catalog import get_all_queries
from salesmart.runtime import storage
from salesmart.runtime.session import build_session
from salesmart.sources.archive import build_archive
from salesmart.sources.feeds import FEEDS
from salesmart.sources.landing import LandingZone
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.control import run_available_now, run_continuously
from salesmart.streaming.sales import ingest_files

EXIT_CHECKS_FAILED = 3

_OPTIONS = {
    "--landing": {"required": True, "help": "folder with the delivered CSV files"},
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--database": {"help": "catalog database in which to publish permanent views"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "day that ages refer to (default: today)",
    },
    "--load-id": {
        "help": "name of this load; give it again to finish a load that stopped"
    },
    "--allow-missing-feeds": {
        "action": "store_true",
        "help": "load a feed without files as empty",
    },
    "--partition-fact": {
        "action": "store_true",
        "help": "store the sales fact by order date",
    },
    "--keep-nulls": {
        "action": "store_true",
        "help": "load empty and unreadable fields as null",
    },
    "--mid-threshold": {
        "type": int,
        "default": MID_THRESHOLD,
        "help": "revenue up to which a product is a low performer",
    },
    "--strict": {
        "action": "store_true",
        "help": f"exit with {EXIT_CHECKS_FAILED} if a check fails",
    },
    "--drop-date": {
        "type": date.fromisoformat,
        "help": "take only the files of this day",
    },
    "--every": {
        "help": "keep running and look for files at this interval, like '1 minute'"
    },
    "--rows": {
        "type": int,
        "default": 50,
        "help": "number of rows to print (default: 50)",
    },
    "--data": {
        "required": True,
        "help": "folder with the Parquet extracts and the line archive",
    },
    "--output": {"help": "new folder for the whole result, as Parquet"},
    "table": {"help": "name of a stored table or report"},
    "statement": {"help": "Spark SQL over the bronze, silver and gold tables"},
    "name": {
        "choices": get_all_queries(),
        "metavar": "name",
        "help": "see the command 'list'",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    options.as_of = options.as_of or date.today()
    return options.run(options) or 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="salesmart", description=__doc__)
    parser.set_defaults(as_of=None, database=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], int | None], *options: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    flags = ("--allow-missing-feeds", "--partition-fact", "--keep-nulls")
    add_command(
        "load",
        _load,
        "--landing",
        "--warehouse",
        "--as-of",
        "--load-id",
        "--database",
        *flags,
    )
    add_command("warnings", _run_warnings, "--landing", "--warehouse")
    add_command("check", _run_checks, "--warehouse", "--as-of", "--strict")
    add_command("gate", _run_quality_gate, "--warehouse")
    add_command(
        "report",
        _run_reports,
        "--warehouse",
        "--as-of",
        "--database",
        "--mid-threshold",
    )
    add_command(
        "update",
        _run_update,
        "--landing",
        "--warehouse",
        "--as-of",
        "--drop-date",
        "--database",
    )
    add_command("merge", _merge, "--landing", "--warehouse", "--as-of", "--drop-date")
    add_command("stream", _run_stream, "--landing", "--warehouse", "--every")
    add_command("show", _show_table, "table", "--warehouse", "--rows")
    add_command("sql", _run_sql, "statement", "--warehouse", "--rows")
    add_command("query", _run_query, "name", "--data", "--output", "--rows")
    add_command("list", _list_queries)
    return parser


def _load(options: Namespace) -> None:
    """Rebuild bronze, silver and gold from the delivered files."""
    warehouse = _warehouse(options)
    landing = _get_landing(options)
    missing_patterns = [
        feed.file_pattern for feed in FEEDS if not landing.lines(feed).inputFiles()
    ]
    if missing_patterns and not options.allow_missing_feeds:
        raise SystemExit(
            f"Nothing was loaded: {landing.root} has no {', '.join(missing_patterns)}"
        )
    load.run_daily_load(
        landing,
        warehouse,
        options.as_of,
        load_id=options.load_id,
        partition_fact=options.partition_fact,
        keep_nulls=options.keep_nulls,
    )
    _print_rows(reporting.sort_for_display(AUDIT_TABLE, read_latest_run(warehouse)))


def _run_warnings(options: Namespace) -> None:
    """Record the input lines that a load skips, pads, truncates or coerces."""
    warehouse = _warehouse(options)
    warehouse.replace(
        WARNINGS_TABLE, find_load_warnings(build_archive(_get_landing(options)))
    )
    warning_counts_df = (
        warehouse.read(WARNINGS_TABLE).groupBy("feed", "problem").count()
    )
    _print_rows(warning_counts_df.orderBy("feed", "problem"))


def _run_checks(options: Namespace) -> int:
    """Run data quality checks on the feeds and the star schema, and save the results."""
    warehouse = _warehouse(options, *load.ALL_TABLES)
    source_df = quality.run_source_checks(
        warehouse, warehouse.bronze, warehouse.silver, options.as_of
    )
    star_df = quality.run_star_checks(
        warehouse, load.read_star(warehouse), warehouse.silver
    )
    warehouse.replace(
        "dq_verdicts",
        union_all([source_df, prepend_labels(star_df, check_query="gold")]),
    )
    results_df = warehouse.read("dq_verdicts")
    _print_rows(results_df.orderBy("check_query", "check_name"))
    all_passed = results_df.filter(F.col("status") == "fail").isEmpty()
    return EXIT_CHECKS_FAILED if options.strict and not all_passed else 0


def _run_quality_gate(options: Namespace) -> None:
    """Split silver sales into an accepted and a quarantine table."""
    warehouse = _warehouse(options, *load.SILVER_TABLES)
    quarantine.gate_sales(warehouse, warehouse.silver)
    _print_row_counts(
        warehouse.read_all([quarantine.ACCEPTED_TABLE, quarantine.QUARANTINE_TABLE])
    )


def _run_reports(options: Namespace) -> None:
    """Build and save all exploratory and analytics reports from the star schema."""
    warehouse = _warehouse(options, *load.STAR_TABLES)
    star = load.read_star(warehouse)
    report_names = reporting.run_exploration(warehouse, star, options.as_of)
    report_names += reporting.run_analytics(
        warehouse, star, options.as_of, options.mid_threshold
    )
    _print_row_counts(warehouse.read_all(report_names))


def _run_update(options: Namespace) -> None:
    """Merge new daily deliveries into the silver tables of the last load, and rebuild gold."""
    warehouse = _warehouse(options, *load.BRONZE_TABLES)
    landing = _get_landing(options)
    daily.run_incremental_load(
        landing, warehouse, options.as_of, drop_date=options.drop_date
    )
    _print_rows(
        daily.get_load_log(warehouse).read().orderBy(F.desc("load_no"), "object_name")
    )


def _merge(options: Namespace) -> None:
    """Merge new daily deliveries into all incremental tables, bootstrapping them from bronze."""
    warehouse = _warehouse(options, *load.BRONZE_TABLES)
    landing = _get_landing(options)
    *targets, fact = _get_incremental_tables(warehouse, options.as_of)
    daily.merge_deliveries(
        landing, warehouse.bronze, targets, [fact], drop_date=options.drop_date
    )
    _print_row_counts({target.table.name: target.read() for target in (*targets, fact)})


def _run_stream(options: Namespace) -> None:
    """Append cleansed rows from the sales files that have landed since the last run."""
    stream = ingest_files(_get_landing(options), _warehouse(options))
    if options.every:
        run_continuously(stream, options.every)
    else:
        run_available_now(stream)


def _show_table(options: Namespace) -> None:
    """Print a stored table or report."""
    warehouse = _warehouse(options, options.table)
    targets = _get_incremental_tables(warehouse, options.as_of)
    keyed_tables = [
        target.set_aside for target in targets if isinstance(target, ReplaceByKeyTable)
    ]
    restatements = RevenueRestatements(warehouse)
    keyed_tables += [
        restatements.months,
        restatements.log,
        daily.get_load_log(warehouse),
    ]
    tables_by_name = {t.table.name: t for t in targets} | {
        t.name: t for t in keyed_tables
    }
    name = options.table
    df = tables_by_name[name].read() if name in tables_by_name else warehouse.read(name)
    _print_rows(reporting.sort_for_display(options.table, df), options.rows)


def _run_sql(options: Namespace) -> None:
    """Run SQL over the tables of the last load."""
    warehouse = _warehouse(options, *load.ALL_TABLES)
    for table in load.ALL_TABLES:
        warehouse.publish(table)
    _print_rows(warehouse.spark.sql(options.statement), options.rows)


def _run_query(options: Namespace) -> None:
    """Run a predefined query on a directory of extracts."""
    result_df = get_all_queries()[options.name](build_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _print_rows(reporting.sort_for_display(options.name, result_df), options.rows)


def _list_queries(_options: Namespace) -> None:
    """List the predefined queries."""
    for name, query in get_all_queries().items():
        print(f"{name:33}{inspect.getdoc(query).splitlines()[0]}")


def _warehouse(options: Namespace, *required_tables: str) -> Warehouse:
    warehouse = Warehouse(build_session(), options.warehouse, options.database)
    for table in required_tables:
        if not warehouse.exists(table):
            raise SystemExit(f"{warehouse.root} has no table {table}")
    return warehouse


def _get_landing(options: Namespace) -> LandingZone:
    landing = LandingZone(build_session(), options.landing)
    if not storage.exists(landing.spark, landing.root):
        raise SystemExit(f"There is no landing folder {landing.root}")
    return landing


def _get_incremental_tables(
    warehouse: Warehouse, as_of: date
) -> list[IncrementalTable]:
    """Return all incremental tables. The fact is last because it depends on the key tables."""
    fact = IncrementalFact(warehouse)
    silver = daily.get_silver_tables(warehouse, as_of).values()
    derived_tables = [CustomerHistory(warehouse), RevenueRestatements(warehouse)]
    return [*silver, *derived_tables, *fact.key_tables, fact]


def _print_row_counts(tables: Mapping[str, DataFrame]) -> None:
    _print_rows(row_counts(tables, "table_name").orderBy("table_name"))


def _print_rows(df: DataFrame, count: int = 50) -> None:
    df.show(count, truncate=60)
