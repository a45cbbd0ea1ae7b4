"""Command-line interface for running batch and streaming jobs and inspecting a warehouse."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import langcensus
from langcensus import models, plans, sources
from langcensus.plans.catalogue import CODE_SOURCES
from langcensus.plans.handover import EXPORT_JOBS, copy_warehouse
from langcensus.plans.reports import define_views
from langcensus.schemas import CATALOGUE
from langcensus.session import build_session
from langcensus.sources.database import Database
from langcensus.sources.tables import read_table
from langcensus.sources.warehouse import EXPORTS_PREFIX, Warehouse
from langcensus.streaming import attributes, crawls, files, monitor, records
from langcensus.streaming.feeds import read_feed

# Stream name -> (function that starts the query, input table).
STREAMS = {
    "catalogue_files": (files.extract_arriving_files, "tree_files"),
    "crawl_completion": (crawls.watch_crawls, "group_pages"),
    "land_records": (records.land_records, "people_groups"),
    "speaker_totals": (records.track_speakers, "people_groups"),
    "daily_intake": (records.track_intake, "people_groups"),
    "enrichment": (attributes.track_attributes, "lookup_bindings"),
    "preservation_monitor": (monitor.track_preservation, "language_revisions"),
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover batch jobs: public functions that require only ``(spark, data_dir)`` and return a DataFrame."""
    jobs = {}
    packages = (
        pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for package in (models, plans, sources)
    )
    for module_info in chain.from_iterable(packages):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            required = [
                key
                for key, parameter in signature.parameters.items()
                if parameter.default is parameter.empty
            ]
            if (
                required == ["spark", "data_dir"]
                and signature.return_annotation is DataFrame
                and name[0] != "_"
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the requested command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in find_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("langcensus").setLevel(logging.INFO)
    options.action(build_session(options.master), options)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = find_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    if options.tree and "tree_dir" not in job_params:
        raise SystemExit(f"{options.job} does not read a folder tree")
    if options.save and not options.warehouse:
        raise SystemExit("--save needs --warehouse")
    if options.codes_from != CODE_SOURCES[0] and not (
        "codes_from" in job_params and options.warehouse
    ):
        raise SystemExit(
            "--codes-from needs --warehouse, and a job that builds speakers or attributes"
        )
    cli_kwargs = {
        "output_dir": options.warehouse,
        "tree_dir": options.tree,
        "codes_from": options.codes_from,
        "allow_empty": options.allow_empty,
    }
    result = job(
        spark,
        options.data,
        **{name: value for name, value in cli_kwargs.items() if name in job_params},
    )
    if options.save:
        warehouse = Warehouse(spark, options.warehouse)
        name = (EXPORTS_PREFIX if options.save == "csv" else "results/") + options.job
        warehouse.publish({name: result})
        print(f"{warehouse.row_count(name)} rows in {warehouse.locations(name)[0]}")
    else:
        result.show(options.show, truncate=False)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    start_query, table = STREAMS[options.stream]
    inputs = [read_feed(spark, options.feed, table)]
    if "catalogue" in inspect.signature(start_query).parameters:
        if not options.data:
            raise SystemExit(
                f"{options.stream} needs --data, for the table of languages"
            )
        inputs.append(read_table(spark, options.data, "languages"))
    start_query(
        *inputs, Warehouse(spark, options.warehouse), options.interval
    ).awaitTermination()


def _tables(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    for name in warehouse.table_names():
        print(f"{name:40} {warehouse.row_count(name):12}", *warehouse.locations(name))


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    print(*Warehouse(spark, options.warehouse).superseded(), sep="\n")


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    EXPORT_JOBS[options.export](Warehouse(spark, options.warehouse), options.data)


def _copy(spark: SparkSession, options: argparse.Namespace) -> None:
    properties = (
        json.loads(Path(options.properties).read_text()) if options.properties else {}
    )
    copy_warehouse(
        Warehouse(spark, options.warehouse),
        Database(options.url, properties, options.text_type),
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    for name in filter(str.isidentifier, warehouse.table_names()):
        warehouse.expose(name)
    if warehouse.exists(CATALOGUE.name):
        define_views(spark)
    spark.sql(options.query).show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="langcensus", description=langcensus.__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every batch job")

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--warehouse", required=name != "run", help="folder of the published tables"
        )
        return subparser

    run = add_command("run", _run, "run a batch job")
    run.add_argument(
        "job", choices=find_jobs(), metavar="job", help="see the command 'list'"
    )
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--tree", help="folder tree of metadata files, to read instead of tree_files"
    )
    run.add_argument(
        "--codes-from",
        choices=CODE_SOURCES,
        default=CODE_SOURCES[0],
        help="the catalogue to build on",
    )
    run.add_argument(
        "--allow-empty",
        action="store_true",
        help="let a build without rows empty its table",
    )
    run.add_argument(
        "--save",
        choices=["parquet", "csv"],
        help="publish the whole result in the warehouse",
    )
    run.add_argument("--show", type=int, default=20, help="rows to print")

    stream = add_command(
        "stream", _stream, "keep a table current from arriving Parquet files"
    )
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--feed", required=True, help="folder in which the files arrive"
    )
    stream.add_argument("--data", help="folder of the input tables")
    stream.add_argument(
        "--interval",
        help="such as '5 minutes'; without it the stream ends once it has caught up",
    )

    add_command(
        "tables",
        _tables,
        "list the tables of a warehouse with their row counts and current folders",
    )
    add_command(
        "superseded",
        _superseded,
        "list the folders of loads that are no longer current",
    )

    export = add_command(
        "export",
        _export,
        "write one of the CSV exports; the later two read that of the catalogue",
    )
    export.add_argument("export", choices=EXPORT_JOBS)
    export.add_argument("--data", required=True, help="folder of the input tables")

    copy = add_command(
        "copy",
        _copy,
        "replace the three tables of a database with those of a warehouse",
    )
    copy.add_argument("--url", required=True, help="JDBC address of the database")
    copy.add_argument(
        "--properties",
        help="JSON file with the connection's properties, such as user and password",
    )
    copy.add_argument(
        "--text-type", default="TEXT", help="the database's type for text of any length"
    )

    sql = add_command(
        "sql",
        _sql,
        "query the tables of a warehouse and the two views on its catalogue",
    )
    sql.add_argument("query")
    sql.add_argument("--show", type=int, default=20, help="rows to print")
    return parser
