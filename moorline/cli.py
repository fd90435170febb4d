"""Port calls and fleet analytics from AIS position reports."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from moorline.operators.profiling import Area
from moorline.plans.checks import CheckReport
from moorline.plans.port_changes import change_ports
from moorline.plans.warehouse import Warehouse, table_sizes
from moorline.queries.catalog import all_queries
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.archive import PartialFeedError
from moorline.sources.feed import DailyFeed, date_range
from moorline.streaming import jobs, ports, vessels

log = logging.getLogger("moorline")

STREAMS = {
    "landing": jobs.LandingStream,
    "calls": jobs.CallStream,
    "positions": vessels.PositionStream,
    "register": vessels.RegisterStream,
    "conflicts": vessels.ConflictStream,
    "hourly-counts": ports.HourlyCountStream,
    "sessions": ports.SessionStream,
    "crossings": ports.CrossingStream,
    "silences": ports.SilenceStream,
}

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a data check failed, and 2 if an input is wrong."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.command(SparkSession.builder.getOrCreate(), args) or 0
    except (FileNotFoundError, PartialFeedError, argparse.ArgumentError) as error:
        log.error("%s", error)
        return 2


def _load_ports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the stored port list with a CSV file."""
    _create_warehouse(spark, args).load_ports(args.ports).show(truncate=False)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land a day or a range of days."""
    warehouse = _create_warehouse(spark, args)
    warehouse.land(
        _resolve_source(spark, args), args.start, args.end, args.allow_missing_days
    )
    days = date_range(args.start, args.end or args.start)
    warehouse.landed.read(days).groupBy("file_date").count().orderBy("file_date").show(
        len(days)
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the derived tables from all landed days."""
    table_sizes(_create_warehouse(spark, args).build()).show(truncate=False)


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the data checks on the stored tables."""
    return _exit_code(_create_warehouse(spark, args).check())


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the ports, land the days, rebuild the tables and check them."""
    days = args.start, args.end, args.allow_missing_days
    return _exit_code(
        _create_warehouse(spark, args).run(
            _resolve_source(spark, args), args.ports, *days
        )
    )


def _change_ports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply an edited port list to all landed days, and rebuild the tables."""
    account = change_ports(
        _create_warehouse(spark, args), DailyFeed(spark, args.source), args.ports
    )
    account.orderBy("port_code").show(args.rows, truncate=False)


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land new or reissued days, and bring the live call table up to date."""
    days = args.start, args.end, args.allow_missing_days
    changes = _create_warehouse(spark, args).update(_resolve_source(spark, args), *days)
    if args.save:
        changes.write.parquet(args.save)
    changes.groupBy("change_type").count().show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current as report files appear in a folder."""
    warehouse = _create_warehouse(spark, args)
    root = f"{warehouse.root}/streams/{args.table}"
    job = STREAMS[args.table](root, warehouse.store.read("ports"), warehouse.rules)
    reports = jobs.read_report_stream(spark, args.inbox, args.files_per_batch)
    if args.every:
        job.start(reports, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(reports).show(truncate=False)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL on the stored tables."""
    _create_warehouse(spark, args).register_views()
    spark.sql(args.statement).show(args.rows, truncate=False)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job on an archive or a warehouse."""
    job = all_queries()[args.name]
    rules = _rules(args)
    limits = {
        name: tuple(given) for name in vars(Area()) if (given := getattr(args, name))
    }
    chosen = {
        "rules": None if rules == DEFAULT_RULES else rules,
        "area": Area(**limits) if limits else None,
        **{name: getattr(args, name) for name in ("day", "mmsi", "port", "output")},
    }
    options = {name: value for name, value in chosen.items() if value is not None}
    if unfit := options.keys() - inspect.signature(job).parameters:
        raise argparse.ArgumentError(
            None, f"{args.name} takes no {' or '.join(sorted(unfit))}"
        )
    result = job(spark, args.folder, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _exit_code(report: CheckReport) -> int:
    report.results.orderBy("passed", "table_name", "check_name").show(
        100, truncate=False
    )
    return 0 if report.passed else 1


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, _rules(args))


def _rules(args: argparse.Namespace) -> Rules:
    return Rules(
        **{rule.name: getattr(args, rule.name) for rule in dataclasses.fields(Rules)}
    )


def _resolve_source(spark: SparkSession, args: argparse.Namespace) -> DailyFeed | str:
    return DailyFeed(spark, args.source) if "{date}" in args.source else args.source


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _build_parser() -> argparse.ArgumentParser:
    thresholds, port_list, days, shown, saved = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    rules = thresholds.add_argument_group("rules (durations in hours)")
    for rule in dataclasses.fields(Rules):
        rules.add_argument(
            f"--{rule.name.replace('_', '-')}",
            type=_hours if rule.type is timedelta else rule.type,
            default=rule.default,
            metavar="N",
            help="default: %(default)s",
        )
    warehouse = argparse.ArgumentParser(add_help=False, parents=[thresholds])
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    port_list.add_argument(
        "--ports", required=True, help="CSV file of the port circles"
    )
    days.add_argument(
        "--source", required=True, help="path of a day's file, using {year}, {date}"
    )
    days.add_argument(
        "--start", required=True, type=date.fromisoformat, help="first day"
    )
    days.add_argument(
        "--end", type=date.fromisoformat, help="last day, if there are several"
    )
    days.add_argument(
        "--allow-missing-days", action="store_true", help="skip days without a file"
    )
    shown.add_argument("--rows", type=int, default=20, help="rows to show")
    saved.add_argument("--save", help="new folder to write the result to, as Parquet")

    parser = argparse.ArgumentParser(prog="moorline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        text = command.__doc__
        subparser = commands.add_parser(
            name, parents=options, help=text, description=text
        )
        subparser.set_defaults(command=command)
        return subparser

    add(_run, warehouse, port_list, days)
    add(_update, warehouse, days, saved)
    add(_load_ports, warehouse, port_list)
    add(_change_ports, warehouse, port_list, shown).add_argument(
        "--source", required=True
    )
    add(_land, warehouse, days)
    add(_build, warehouse)
    add(_check, warehouse)
    add(_sql, warehouse, shown).add_argument("statement")

    stream = add(_stream, warehouse)
    stream.add_argument("table", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which report files appear"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every", help="keep running, at an interval such as '1 minute'"
    )

    query = add(_query, thresholds, shown, saved)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "jobs:\n" + "\n".join(
        f"  {name:<29}{job.__doc__.splitlines()[0]}"
        for name, job in all_queries().items()
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of the jobs below"
    )
    query.add_argument(
        "--archive", "--warehouse", dest="folder", required=True, help="the input"
    )
    query.add_argument("--output", help="folder for the tables that the job stores")
    choices = query.add_argument_group("choices, for the jobs that take them")
    choices.add_argument("--day", type=date.fromisoformat)
    choices.add_argument("--mmsi", type=int, help="one radio id")
    choices.add_argument("--port", help="one port code")
    for name, (low, _) in vars(Area()).items():
        option = f"--{name.replace('_', '-')}"
        choices.add_argument(
            option, type=type(low), nargs=2, metavar=("MIN", "MAX"), help="area"
        )
    return parser
