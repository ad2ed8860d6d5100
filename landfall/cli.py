"""Command-line interface: ``python -m landfall`` or ``spark-submit landfall/__main__.py``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from landfall import plans
from landfall.functions.anchors import (
    FILE_LINK_PATTERN,
    closed_anchors,
    repaired_anchors,
)
from landfall.operators.discovery import LinkRule
from landfall.operators.landing import LandingRules, count_files_per_datasource
from landfall.plans.drop_folder import ingest_folder
from landfall.plans.handover import import_ledger, ingest_discovered_links
from landfall.plans.ingest import ingest_queue
from landfall.plans.monthly import run_monthly
from landfall.sources.current import current_ledger
from landfall.storage.export import export_store
from landfall.storage.lake import Lake, Locations
from landfall.streaming import archives, downloads, fulfilment, ingest, ledger, links
from landfall.streaming import jobs as streams

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_STANDALONE_STREAMS = {
    "catalog": links.update_link_catalog,
    "ledger": ledger.update_ledger,
    "archives": archives.land_newest_editions,
    "health": downloads.update_download_health,
    "bursts": downloads.update_retry_bursts,
    "fulfilment": fulfilment.update_fulfilment,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, then save its result or show the first rows."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"landfall {args.name}").getOrCreate()
    result = args.command(spark, args)
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.show, truncate=False)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs and reports that require only ``spark`` and ``data_dir``, keyed by name."""
    modules = [
        import_module(module_info.name)
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in [*modules, streams]
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _get_required_arguments(function) == ["spark", "data_dir"]
    }


def _monthly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Discover links on the current pages, ingest new files and record them in the ledger."""
    link_rule = LinkRule(
        args.pattern, repaired_anchors if args.repair_html else closed_anchors
    )
    job = partial(run_monthly, link_rule=link_rule, rules=_build_landing_rules(args))
    return job(
        spark, args.input, _resolve_locations(args), args.run_time, args.datasource
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest and record new files from the link queue or from a discovery job's output."""
    lake = Lake.open(spark, _resolve_locations(args), inherit_from=args.input)
    job_args = args.input, lake, args.run_time, _build_landing_rules(args)
    landed = (
        ingest_discovered_links(spark, args.links, *job_args)
        if args.links
        else ingest_queue(spark, *job_args)
    )
    return count_files_per_datasource(landed)


def _drop_folder(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest the CSV and ZIP files in a folder."""
    return ingest_folder(spark, args.folder, args.out)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Process data that has arrived in an inbox since the last run."""
    if args.job in _STANDALONE_STREAMS:
        return _STANDALONE_STREAMS[args.job](spark, args.inbox, args.out).read()
    if args.input is None:
        raise SystemExit(f"the {args.job} stream needs --input")
    if args.job == "ingest":
        job = partial(ingest.ingest_arrived_pages, rules=_build_landing_rules(args))
        lake = job(spark, args.inbox, args.out, args.input, args.run_time)
        return count_files_per_datasource(lake.store.landings())
    ledger_df = current_ledger(spark, args.input)
    return links.extend_work_list(spark, args.inbox, args.out, ledger_df).read()


def _import_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import an external ledger, in either supported layout, into the lake's ledger."""
    import_ledger(
        Lake.open(spark, _resolve_locations(args), args.input).ledger,
        args.path,
        args.format,
    )


def _lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the ledger records for a URL."""
    return Lake.open(spark, _resolve_locations(args)).ledger.records_of(args.url)


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Sync the store to a folder of regular files."""
    lake = Lake.open(
        spark, _resolve_locations(args), inherit_from=args.input or args.lake
    )
    return export_store(lake, args.folder, args.datasource)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run any other job or report by name."""
    job = get_jobs()[args.job]
    options = {
        "out_dir": args.out,
        "run_time": args.run_time,
        "path_table": args.path_table,
    }
    supported_options = options.keys() & inspect.signature(job).parameters.keys()
    if args.path_table and "path_table" not in supported_options:
        raise SystemExit(f"{args.job} cannot read bodies by path")
    return job(spark, args.input, **{name: options[name] for name in supported_options})


def _build_parser() -> argparse.ArgumentParser:
    make_parent_parser = partial(argparse.ArgumentParser, add_help=False)
    output_opts, input_opts, lake_opts, time_opts, landing_opts = (
        make_parent_parser() for _ in range(5)
    )
    output_opts.add_argument(
        "--save", metavar="PATH", help="write the result there as Parquet"
    )
    output_opts.add_argument(
        "--show", metavar="N", type=int, default=50, help="else show N rows of it"
    )
    input_opts.add_argument("--input", required=True, help="folder of the input tables")
    lake_opts.add_argument(
        "--lake", required=True, help="folder of the store, ledger and quarantine"
    )
    lake_opts.add_argument("--store", help="another place for the store")
    lake_opts.add_argument("--ledger", help="another place for the ledger")
    time_opts.add_argument(
        "--run-time", type=datetime.fromisoformat, default=datetime.now()
    )
    landing_opts.add_argument(
        "--overwrite", action="store_true", help="replace files under taken keys"
    )
    landing_opts.add_argument(
        "--strict", action="store_true", help="fail on bad input, landing nothing"
    )
    landing_opts.add_argument(
        "--record-each-file", action="store_true", help="not only a url's last"
    )
    landing_opts.add_argument(
        "--path-table", help="responses that name their bodies' files"
    )
    landing_opts.add_argument(
        "--waves", type=int, default=1, help="land in this many commits"
    )

    parser = argparse.ArgumentParser(prog="landfall")
    subparsers = parser.add_subparsers(dest="name", required=True)

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=[*parents, output_opts]
        )
        subparser.set_defaults(command=handler)
        return subparser

    command = add_command(
        "monthly", _monthly, input_opts, lake_opts, time_opts, landing_opts
    )
    command.add_argument(
        "--datasource", action="append", help="default: the active ones"
    )
    command.add_argument(
        "--pattern", default=FILE_LINK_PATTERN, help="what makes an href a file link"
    )
    command.add_argument(
        "--repair-html", action="store_true", help="parse pages forgivingly"
    )

    command = add_command(
        "ingest", _ingest, input_opts, lake_opts, time_opts, landing_opts
    )
    command.add_argument(
        "--links", help="link records of a discovery job, instead of the queue"
    )

    command = add_command("drop-folder", _drop_folder)
    command.add_argument("folder")
    command.add_argument("--out", required=True, help="folder to write to")

    command = add_command("stream", _stream, time_opts, landing_opts)
    command.add_argument("job", choices=["ingest", "work-list", *_STANDALONE_STREAMS])
    command.add_argument(
        "--inbox", required=True, help="has a folder <table>.parquet per stream"
    )
    command.add_argument(
        "--out", required=True, help="folder of the result and the saved progress"
    )
    command.add_argument(
        "--input", help="folder of the tables that don't arrive as a stream"
    )

    command = add_command("import-ledger", _import_ledger, lake_opts)
    command.add_argument("path")
    command.add_argument("--format", default="parquet")
    command.add_argument(
        "--input", help="folder of an earlier file_ledger to carry on from too"
    )

    add_command("lookup", _lookup, lake_opts).add_argument("url")

    command = add_command("export", _export, lake_opts)
    command.add_argument("folder")
    command.add_argument("--datasource", help="default: all")
    command.add_argument(
        "--input", help="folder of the earlier store; default: the lake's"
    )

    command = add_command("run", _run, input_opts, time_opts)
    command.add_argument(
        "job", choices=sorted(get_jobs()), metavar="job", help="one of %(choices)s"
    )
    command.add_argument("--out", help="folder to write to, for a job that writes")
    command.add_argument("--path-table", help="responses that name their bodies' files")
    return parser


def _resolve_locations(args: argparse.Namespace) -> Locations:
    defaults = Locations.below(args.lake)
    return Locations(
        args.store or defaults.store,
        args.ledger or defaults.ledger,
        defaults.quarantine,
    )


def _build_landing_rules(args: argparse.Namespace) -> LandingRules:
    return LandingRules(
        overwrite=args.overwrite,
        ledger_keys=("url", "filename") if args.record_each_file else ("url",),
        path_table=args.path_table,
        strict=args.strict,
        waves=args.waves,
    )


def _get_required_arguments(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
