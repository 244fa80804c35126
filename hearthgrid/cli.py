"""Run batch jobs, streaming jobs and queries from the command line."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthgrid.plans import (
    analysis,
    delivered,
    everything,
    households,
    ingest,
    input_tables,
    locations,
    revisions,
    surveys,
    weather,
)
from hearthgrid.plans.archive import MonthlyArchive
from hearthgrid.queries import discover_queries
from hearthgrid.session import build_session
from hearthgrid.sources.csv_tables import read_catalog_file
from hearthgrid.sources.datasets import DatasetFolder
from hearthgrid.sources.files import list_files
from hearthgrid.sources.tables import Inputs
from hearthgrid.streaming.batches import BYTES_PER_BATCH, read_table_stream
from hearthgrid.streaming.heat_spells import HeatSpells
from hearthgrid.streaming.inbox import Inbox
from hearthgrid.streaming.ingest import ModuleIngest
from hearthgrid.streaming.monthly_weather import MonthlyWeather
from hearthgrid.streaming.poverty_monitor import PovertyMonitor
from hearthgrid.streaming.spatial_match import SpatialMatch
from hearthgrid.variables import SURVEY_KEY

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

OPTIONS = {
    "name": {
        "choices": list(discover_queries()),
        "metavar": "name",
        "help": "see the list command",
    },
    "--inputs": {"required": True, "help": "folder with the input tables"},
    "--catalog": {
        "help": "CSV file to take the variable catalog from, and not the inputs"
    },
    "--prepared": {
        "help": "output folder of the survey job, to take the registry from"
    },
    "--output": {"required": True, "help": "folder that the job keeps its results in"},
    "--to": {"required": True, "nargs": "+", "help": "folders to publish to"},
    "--keep-existing": {
        "action": "store_true",
        "help": "skip what is already published",
    },
    "--max-bytes": {
        "type": int,
        "help": "skip, with a warning, weather files of this size or more",
    },
    "--inbox": {"required": True, "help": "folder that new files arrive in"},
    "--spatial-inbox": {
        "required": True,
        "help": "folder that new spatial rows arrive in",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--buckets": {
        "type": int,
        "help": "parts that a new output is stored in; use more for more data",
    },
    "--batch-bytes": {
        "type": int,
        "default": BYTES_PER_BATCH,
        "help": "input that one batch takes",
    },
    "--save": {"help": "new folder to write the whole result to, as Parquet"},
}
STREAM_OPTIONS = ("--inbox", "--output", "--every", "--batch-bytes")

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return decorator


def _build_inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    overrides = {}
    if getattr(args, "catalog", None):
        overrides["variable_catalog"] = read_catalog_file(spark, args.catalog)
    if getattr(args, "prepared", None):
        registry = surveys.SurveyOutput(spark, args.prepared).registry
        if not registry.exists():
            raise FileNotFoundError(registry.path)
        overrides["survey_registry"] = registry.read()
    return Inputs(spark, args.inputs, **overrides)


@_register_command("tables", "--inbox", "--inputs", "--catalog")
def _tables(spark, args):
    """Load a directory tree of Stata files into the input module tables and file catalog."""
    files = list_files(spark, args.inbox, "*.dta")
    catalog = _build_inputs(spark, args).variable_catalog
    return input_tables.build_input_tables(files, catalog, args.inputs)


@_register_command("merge-modules", "--inbox", "--inputs", "--catalog")
def _run_merge_modules(spark, args):
    """Like `tables`, but reject files with incompatible values and report each file's status."""
    files = list_files(spark, args.inbox, "*.dta")
    catalog = _build_inputs(spark, args).variable_catalog
    return input_tables.merge_delivery(files, catalog, args.inputs).history()


@_register_command("deliver", "--inbox", "--inputs", "--catalog", "--output")
def _run_delivery(spark, args):
    """Ingest new Stata files from a directory tree and build the prepared datasets."""
    return delivered.prepare_delivered(
        _build_inputs(spark, args), args.inbox, args.output
    )


@_register_command("surveys", "--inputs", "--catalog", "--output")
def _run_surveys(spark, args):
    """Write person, household and cell datasets for the pending surveys."""
    return surveys.prepare_surveys(_build_inputs(spark, args), args.output)


@_register_command(
    "households", "--inputs", "--catalog", "--output", "--to", "--keep-existing"
)
def _run_households(spark, args):
    """Publish per-survey household datasets and their manifest, dropping empty columns."""
    if args.keep_existing:
        return households.publish_new_households(
            _build_inputs(spark, args), args.to, args.output
        )
    return households.publish_households(
        _build_inputs(spark, args), args.to, args.output
    )


@_register_command("locations", "--inputs", "--prepared", "--to", "--keep-existing")
def _run_locations(spark, args):
    """Publish grid cells and geometries for the registered surveys."""
    return locations.prepare_locations(
        _build_inputs(spark, args), args.to, not args.keep_existing
    )


@_register_command(
    "weather",
    "--inputs",
    "--catalog",
    "--prepared",
    "--to",
    "--keep-existing",
    "--max-bytes",
)
def _weather(spark, args):
    """Publish monthly weather data for the surveyed countries."""
    inputs = _build_inputs(spark, args)
    return weather.prepare_weather(
        inputs, args.to, not args.keep_existing, args.max_bytes
    )


@_register_command("drought", "--inputs", "--prepared", "--to", "--keep-existing")
def _run_drought(spark, args):
    """Publish six-month drought indices for the surveyed countries."""
    return weather.publish_drought_indices(
        _build_inputs(spark, args), args.to, not args.keep_existing
    )


@_register_command(
    "all", "--inputs", "--catalog", "--output", "--to", "--keep-existing", "--max-bytes"
)
def _run_all(spark, args):
    """Run the survey, location and weather jobs in order."""
    inputs = _build_inputs(spark, args)
    overwrite = not args.keep_existing
    return everything.prepare_all(
        inputs, args.output, args.to, overwrite, args.max_bytes
    )


@_register_command("ingest", "--inbox", "--output")
def _run_ingest(spark, args):
    """Convert the Stata modules in a directory tree to Parquet."""
    files = list_files(spark, args.inbox, "*.dta")
    persons = ingest.ingest_persons(files, args.output)
    cells = ingest.ingest_cells(files, args.output)
    return persons.select("path").union(cells.select("path")).groupBy("path").count()


@_register_command("merge-releases", "--inputs", "--output")
def _run_merge_releases(spark, args):
    """Merge the preferred release of each survey's person module into the output table."""
    inputs = _build_inputs(spark, args)
    table = DatasetFolder(spark, args.output)
    return revisions.merge_releases(table, inputs.persons, inputs.file_catalog)


@_register_command("merge-weather", "--inputs", "--output")
def _run_merge_weather(spark, args):
    """Merge completed months from the daily feed into the monthly archive."""
    inputs = _build_inputs(spark, args)
    archive = MonthlyArchive(spark, args.output)
    archive.start(inputs.weather_monthly)
    archive.merge(inputs.weather_daily)
    return archive.read().groupBy("code", "origin").count()


@_register_command("analysis", "--inputs", "--output")
def _run_analysis(spark, args):
    """Write the analysis dataset of household outcomes, locations and lagged weather."""
    analysis_df = analysis.build_analysis_dataset(
        _build_inputs(spark, args), args.output
    )
    return analysis_df.groupBy(SURVEY_KEY).count()


def _run_streaming_job(job, args: argparse.Namespace, *streams: DataFrame) -> DataFrame:
    job.start(*streams, interval=args.every).awaitTermination()
    return job.result()


@_register_command("watch-modules", "--inbox", "--output", "--every")
def _watch_modules(spark, args):
    """Ingest Stata person modules as they arrive."""
    inbox = Inbox(spark, args.inbox, f"{args.output}/arrivals", "*.dta")
    job = ModuleIngest(spark, args.output)
    query = job.start(inbox.stream(), args.every)
    if args.every:
        inbox.keep_noting(args.every)
        spark.streams.awaitAnyTermination()
    query.awaitTermination()
    return job.result()


@_register_command("watch-weather", *STREAM_OPTIONS, "--buckets")
def _watch_weather(spark, args):
    """Update monthly weather indices as daily reports arrive."""
    reports = read_table_stream(spark, args.inbox, "weather_daily", args.batch_bytes)
    return _run_streaming_job(
        MonthlyWeather(spark, args.output, args.buckets), args, reports
    )


@_register_command("watch-heat", *STREAM_OPTIONS, "--buckets")
def _watch_heat(spark, args):
    """Track heat waves as daily reports arrive."""
    reports = read_table_stream(spark, args.inbox, "weather_daily", args.batch_bytes)
    return _run_streaming_job(
        HeatSpells(spark, args.output, args.buckets), args, reports
    )


@_register_command("watch-poverty", "--inputs", *STREAM_OPTIONS)
def _watch_poverty(spark, args):
    """Validate each file's poverty rate as its person rows arrive."""
    inputs = _build_inputs(spark, args)
    monitor = PovertyMonitor(inputs.price_factors, inputs.published_rates, args.output)
    return _run_streaming_job(
        monitor, args, read_table_stream(spark, args.inbox, "persons", args.batch_bytes)
    )


@_register_command("watch-matches", *STREAM_OPTIONS, "--spatial-inbox", "--buckets")
def _watch_matches(spark, args):
    """Join person and spatial rows as they arrive on either stream."""
    persons = read_table_stream(spark, args.inbox, "persons", args.batch_bytes)
    spatial = read_table_stream(
        spark, args.spatial_inbox, "household_spatial", args.batch_bytes
    )
    return _run_streaming_job(
        SpatialMatch(spark, args.output, args.buckets), args, persons, spatial
    )


@_register_command("query", "name", "--inputs", "--save")
def _run_query(spark, args):
    """Run a predefined query."""
    result = discover_queries()[args.name](spark, args.inputs)
    if not args.save:
        return result
    result.write.parquet(args.save)
    return spark.read.parquet(args.save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthgrid", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.add_argument(
            "--show", type=int, default=100, help="rows of the result to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:<31}{query.__doc__}")
    else:
        handler, _ = COMMANDS[args.command]
        handler(build_session(), args).show(args.show, truncate=80)
