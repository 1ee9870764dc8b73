"""Command-line interface. Each subcommand loads its inputs and runs one library job."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tenderloom.operators.boundaries import with_polygons
from tenderloom.operators.conformance import merge_schema_patches
from tenderloom.operators.mapping import ColumnMapping, load_mapping
from tenderloom.operators.packaging import PackageSettings, today
from tenderloom.operators.years import EmptyYearError
from tenderloom.plans import reconciliation
from tenderloom.plans.feeds import queries as feed_queries
from tenderloom.plans.feeds.fields import diff_publications
from tenderloom.plans.feeds.publishing import feed_publication, publish_feeds
from tenderloom.plans.feeds.records import compile_records
from tenderloom.plans.indicators import queries as indicator_queries
from tenderloom.plans.indicators.importing import run_import
from tenderloom.plans.indicators.profiles import department_profiles
from tenderloom.plans.indicators.readings import ReadingRules
from tenderloom.plans.models import queries as model_queries
from tenderloom.plans.notices import queries as notice_queries
from tenderloom.plans.notices.conversion import DEFAULT_MAPPING, build_release_schema
from tenderloom.plans.notices.exports import NoticeStore
from tenderloom.plans.notices.publishing import publish_notices, yearly_publication
from tenderloom.plans.notices.schema import NOTICE_RELEASE
from tenderloom.plans.notices.tables import flatten_publication
from tenderloom.plans.notices.vocabulary import OCID_PREFIX
from tenderloom.plans.regions import queries as region_queries
from tenderloom.plans.regions.layers import write_simplified_layer
from tenderloom.plans.regions.locating import locate_districts
from tenderloom.plans.regions.tree import RegionSettings
from tenderloom.plans.spending import queries as spending_queries
from tenderloom.plans.tenders import queries as tender_queries
from tenderloom.schemas import MissingColumnsError, UnknownPathError
from tenderloom.session import build_session
from tenderloom.settings import load_feed_jobs, load_import_job
from tenderloom.sources.geojson import scan_geojson
from tenderloom.sources.inputs import TableInput, open_worksheets
from tenderloom.sources.sqlite import OpenDatabaseError
from tenderloom.sources.stored import StoredTable
from tenderloom.sources.tables import TABLE_SCHEMAS, read_table
from tenderloom.storage import read_text
from tenderloom.streaming.indicators import stream_latest_indicators
from tenderloom.streaming.notices import stream_notice_releases, stream_tender_state
from tenderloom.streaming.purchasing import (
    stream_direct_order_totals,
    stream_monthly_payments,
)
from tenderloom.streaming.running import StreamFolder, read_parquet_stream

_QUERY_MODULES = (
    notice_queries,
    feed_queries,
    reconciliation,
    region_queries,
    indicator_queries,
    tender_queries,
    spending_queries,
    model_queries,
)
_STREAMS = (
    "notice_releases",
    "tender_state",
    "direct_order_totals",
    "monthly_payments",
    "latest_indicators",
)


def discover_reports(
    modules: Sequence[ModuleType] = _QUERY_MODULES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the report jobs by name. Each runs on a directory of tables and returns a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def _load_column_mapping(
    spark: SparkSession, args: argparse.Namespace
) -> ColumnMapping:
    if args.mapping is None:
        return DEFAULT_MAPPING
    columns = {"source_header": args.header_column, "target_path": args.path_column}
    return load_mapping(
        TableInput(args.mapping, columns=columns).read(spark, "column_mappings")
    )


def _package_settings(args: argparse.Namespace) -> PackageSettings:
    links = {
        "extensions": args.extension,
        "license": args.license,
        "publication_policy": args.policy,
    }
    return PackageSettings(
        args.publisher, args.uri, args.run_date, max_releases=args.max_releases, **links
    )


def _publish_notices(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = open_worksheets(spark, args.input, args.sheet), _load_column_mapping(
        spark, args
    )
    publication = yearly_publication(spark, args.output)
    schema_texts = [read_text(spark, path) for path in args.schema]
    schema = (
        build_release_schema(*inputs, merge_schema_patches(schema_texts))
        if schema_texts
        else NOTICE_RELEASE
    )
    options = {
        "year": args.year,
        "resume": args.resume,
        "schema": schema,
        "prefix": args.prefix,
    }
    publish_notices(*inputs, publication, _package_settings(args), **options)


def _load_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    batch_df = open_worksheets(spark, args.input, args.sheet)
    NoticeStore(spark, args.output, batch_df.schema).load(batch_df)


def _publish_feeds(spark: SparkSession, args: argparse.Namespace) -> None:
    jobs = [
        job
        for job in load_feed_jobs(args.settings, args.run_date)
        if not args.feed or job.feed in args.feed
    ]
    publish_feeds(spark, jobs, resume=args.resume)


def _compile_records(spark: SparkSession, args: argparse.Namespace) -> None:
    if feeds_without_paths := [name for name, *paths in args.feed if not paths]:
        raise SystemExit(
            f"--feed takes a name and then its folders, but got only {feeds_without_paths[0]}"
        )
    compile_records(
        spark,
        {name: paths for name, *paths in args.feed},
        args.output,
        _package_settings(args),
    )


def _import_indicators(spark: SparkSession, args: argparse.Namespace) -> None:
    run_import(spark, load_import_job(args.settings))


def _risk_profiles(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(
        department_profiles(
            spark, load_import_job(args.settings), args.dataset, args.period
        ),
        args.output,
    )


def _locate_districts(spark: SparkSession, args: argparse.Namespace) -> None:
    job = load_import_job(args.settings)
    located_df = locate_districts(
        StoredTable.open(spark, f"{job.output}/regions").read(),
        job.regions,
        args.output,
    )
    located_df.groupBy("verdict").count().show()


def _simplify_layer(spark: SparkSession, args: argparse.Namespace) -> None:
    layer_df = with_polygons(scan_geojson(spark, args.layer)).drop("geometry_json")
    write_simplified_layer(
        layer_df, ["file", "feature_nr"], args.tolerance, args.output
    )


def _diff_feeds(spark: SparkSession, args: argparse.Namespace) -> None:
    publications = feed_publication(spark, args.old), feed_publication(spark, args.new)
    diff_publications(*publications, f"{args.output}/fields").write.parquet(
        f"{args.output}/processes"
    )


def _flatten(spark: SparkSession, args: argparse.Namespace) -> None:
    open_publication = feed_publication if args.feeds else yearly_publication
    flatten_publication(open_publication(spark, args.publication), args.output)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    print(*StoredTable.open(spark, args.table).compact(), sep="\n")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    folder = StreamFolder(args.output, args.interval)

    def read_stream(table: str) -> DataFrame:
        return read_parquet_stream(
            spark, args.inbox, TABLE_SCHEMAS[table], args.files_per_batch
        )

    def read_static(table: str) -> DataFrame:
        if args.tables is None:
            raise SystemExit(
                f"The stream {args.name} needs --tables, a folder with {table}.parquet"
            )
        return read_table(spark, args.tables, table)

    if args.name == "notice_releases":
        query = stream_notice_releases(
            read_stream("notices"), folder, _load_column_mapping(spark, args)
        )
    elif args.name == "tender_state":
        query = stream_tender_state(read_stream("notices"), folder)
    elif args.name == "direct_order_totals":
        query = stream_direct_order_totals(
            read_stream("po_lines"), folder, read_static("requisitions")
        )
    elif args.name == "monthly_payments":
        query = stream_monthly_payments(read_stream("payments"), folder)
    else:
        schema = read_static("indicator_readings").schema
        rules = ReadingRules(
            schema.names,
            read_static("indicator_catalog"),
            read_static("boundary_features"),
        )
        readings_df = read_parquet_stream(
            spark, args.inbox, schema, args.files_per_batch
        )
        query = stream_latest_indicators(readings_df, folder, rules)
    query.finish()


def _parse_job_arguments(
    job: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments for the string, integer and date parameters of ``job``."""
    type_parsers = {str: str, int: int, datetime.date: datetime.date.fromisoformat}
    parsers = {
        parameter.name: parser
        for parameter in list(inspect.signature(job).parameters.values())[2:]
        for param_type, parser in type_parsers.items()
        if parameter.annotation in (param_type, param_type | None)
    }
    pairs = [assignment.partition("=") for assignment in assignments]
    if unknown := [name for name, _, _ in pairs if name not in parsers]:
        raise SystemExit(
            f"Cannot set {', '.join(unknown)}; {job.__name__} takes: {', '.join(parsers) or 'nothing'}"
        )
    return {name: parsers[name](value) for name, _, value in pairs}


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_reports()[args.name]
    _write_or_show(
        job(spark, args.tables, **_parse_job_arguments(job, args.set)), args.output
    )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    worksheet_args = argparse.ArgumentParser(add_help=False)
    worksheet_args.add_argument(
        "--input",
        required=True,
        help="workbooks (a path ending in .xlsx) or a Parquet table",
    )
    worksheet_args.add_argument(
        "--sheet", help="the worksheet's name (default: the first)"
    )
    worksheet_args.add_argument(
        "--output", required=True, help="the folder to create or update"
    )

    mapping_args = argparse.ArgumentParser(add_help=False)
    mapping_args.add_argument(
        "--mapping", help="a CSV, XLSX or Parquet table of headers and release paths"
    )
    mapping_args.add_argument(
        "--header-column",
        default="source_header",
        help="the mapping's column of headers",
    )
    mapping_args.add_argument(
        "--path-column", default="target_path", help="the mapping's column of paths"
    )

    date_args = argparse.ArgumentParser(add_help=False)
    date_args.add_argument(
        "--run-date",
        type=datetime.date.fromisoformat,
        default=today(),
        help="default: today in UTC",
    )

    package_args = argparse.ArgumentParser(add_help=False)
    package_args.add_argument("--publisher", required=True)
    package_args.add_argument("--uri", required=True)
    package_args.add_argument("--license", help="the URL of the licence")
    package_args.add_argument("--policy", help="the URL of the publication policy")
    package_args.add_argument(
        "--extension",
        action="append",
        default=[],
        help="an extension's URL; may be repeated",
    )
    package_args.add_argument(
        "--max-releases",
        type=int,
        default=PackageSettings.max_releases,
        help="per package",
    )

    run_args = argparse.ArgumentParser(add_help=False, parents=[date_args])
    run_args.add_argument(
        "--resume", action="store_true", help="skip what the output records as complete"
    )

    parser = argparse.ArgumentParser(prog="tenderloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(job=job)
        return subparser

    notice_parents = worksheet_args, mapping_args, package_args, run_args
    notices = add_command(
        "publish-notices",
        _publish_notices,
        "publish worksheets by year",
        *notice_parents,
    )
    notices.add_argument(
        "--prefix", default=OCID_PREFIX, help="the publisher's ocid prefix"
    )
    notices.add_argument("--year", type=int, help="replace only this year")
    notices.add_argument(
        "--schema",
        action="append",
        default=[],
        help="a JSON Schema file; repeat it for each patch",
    )

    add_command(
        "load-exports",
        _load_exports,
        "merge worksheet exports into a table of current rows",
        worksheet_args,
    )

    feeds = add_command(
        "publish-feeds", _publish_feeds, "publish the purchasing feeds", run_args
    )
    feeds.add_argument("settings", help="a TOML file")
    feeds.add_argument(
        "--feed", action="append", help="only this feed; may be repeated"
    )

    records = add_command(
        "compile-records",
        _compile_records,
        "merge release packages into records",
        package_args,
        date_args,
    )
    records.add_argument(
        "--feed",
        nargs="+",
        action="append",
        required=True,
        metavar=("NAME", "FOLDER"),
        help="later feeds win",
    )
    records.add_argument(
        "--output", required=True, help="the folder to create or update"
    )

    diff = add_command(
        "diff-feeds",
        _diff_feeds,
        "compare two publications of the feeds, field by field",
    )
    diff.add_argument("old", help="the earlier publication folder")
    diff.add_argument("new", help="the later publication folder")
    diff.add_argument(
        "--output",
        required=True,
        help="a new folder for the tables processes and fields",
    )

    flatten = add_command(
        "flatten", _flatten, "turn a publication into linked flat tables"
    )
    flatten.add_argument("publication", help="any publisher's folder of packages")
    flatten.add_argument(
        "--feeds", action="store_true", help="the packages are by feed instead"
    )
    flatten.add_argument("--output", required=True, help="a new folder for the tables")

    compact = add_command(
        "compact",
        _compact,
        "fold a stored table's batches, and list the folders that may then go",
    )
    compact.add_argument("table", help="the table's folder")

    imports = add_command(
        "import-indicators",
        _import_indicators,
        "import map layers and datasets of readings",
    )
    imports.add_argument("settings", help="a TOML file")

    profiles = add_command(
        "risk-profiles",
        _risk_profiles,
        "rank the departments of an imported deployment by risk",
    )
    profiles.add_argument("settings", help="the deployment's TOML file")
    profiles.add_argument("dataset")
    profiles.add_argument(
        "--period", help="a month as yyyy_MM (default: that of the settings)"
    )
    profiles.add_argument(
        "--output", help="a new Parquet table (default: show the first rows)"
    )

    locate = add_command(
        "locate-districts",
        _locate_districts,
        "check the imported districts' parents against the map",
    )
    locate.add_argument("settings", help="the deployment's TOML file")
    locate.add_argument(
        "--output",
        required=True,
        help="a new Parquet table for proposals and conflicts",
    )

    simplify = add_command(
        "simplify-layer",
        _simplify_layer,
        "simplify adjoining regions without slivers between them",
    )
    simplify.add_argument("layer", help="GeoJSON files")
    simplify.add_argument("--tolerance", type=float, default=RegionSettings.tolerance)
    simplify.add_argument("--output", required=True, help="a new Parquet table")

    stream = add_command(
        "stream",
        _stream,
        "process arriving files, going on from saved progress",
        mapping_args,
    )
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--output", required=True, help="the folder for the result and the progress"
    )
    stream.add_argument(
        "--tables", help="the folder of the tables that the stream looks things up in"
    )
    stream.add_argument(
        "--interval", help='keep running, with a batch every e.g. "5 minutes"'
    )
    stream.add_argument("--files-per-batch", type=int, default=1_000)

    report = add_command("report", _report, "run a report on a folder of tables")
    report.add_argument(
        "name",
        choices=sorted(discover_reports()),
        metavar="name",
        help="one of: %(choices)s",
    )
    report.add_argument("--tables", required=True, help="a folder of <table>.parquet")
    report.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the report",
    )
    report.add_argument(
        "--output", help="a new Parquet table (default: show the first rows)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``. Input errors exit with a message instead of a traceback."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tenderloom").setLevel(logging.INFO)
    try:
        args.job(SparkSession.getActiveSession() or build_session(), args)
    except (
        EmptyYearError,
        MissingColumnsError,
        UnknownPathError,
        OpenDatabaseError,
        FileNotFoundError,
    ) as error:
        raise SystemExit(str(error)) from error
