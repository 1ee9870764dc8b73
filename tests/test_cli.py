"""End-to-end tests for the CLI commands, from a publisher's raw input files to the output directories."""

import json
from datetime import date
from pathlib import Path

import pytest

from tenderloom.cli import main, discover_reports
from tenderloom.settings import load_feed_jobs, load_import_job
from tenderloom.sources.stored import StoredTable
from tenderloom.sources.tables import NOTICE_PATHS, TABLE_SCHEMAS
from tests.files import make_text_row, write_database, write_workbook
from tests.support import make_df, collect_sorted_rows, write_tables

EXAMPLES = Path(__file__).parent.parent / "examples"

pytestmark = pytest.mark.usefixtures("spark")


def read_releases(directory):
    return [
        release
        for file in directory.rglob("*.json")
        for release in json.loads(file.read_text())["releases"]
    ]


def copy_example_settings(name, directory):
    """Copy an example settings file into ``directory`` and rewrite its paths to point there."""
    text = (
        (EXAMPLES / name)
        .read_text()
        .replace('"/data/', f'"{directory}/')
        .replace('"/mnt/extracts/', f'"{directory}/')
    )
    (directory / name).write_text(text)
    return str(directory / name)


def test_publishes_workbooks_with_custom_headers(spark, tmp_path):
    headers = {
        column: f"Kolom {index}. ({column[:3]})"
        for index, column in enumerate(NOTICE_PATHS)
    }
    row = {
        "publication_id": "007",
        "tender_ref": "T",
        "publication_date": "03-02-2020",
        "tender_title": "Roads & ways",
    }
    write_workbook(
        tmp_path / "export.xlsx",
        [
            make_text_row(list(headers.values())),
            make_text_row(list(map(row.get, headers))),
        ],
    )
    mapping = "".join(
        f'"{headers[column].upper()} ",note,{path}\n'
        for column, path in NOTICE_PATHS.items()
    )
    (tmp_path / "mapping.csv").write_text("Field,Remark,Path\n" + mapping)
    command = [
        "publish-notices",
        "--input",
        f"{tmp_path}/*.xlsx",
        "--sheet",
        "Data",
        "--output",
        f"{tmp_path}/out",
    ]
    command += [
        "--mapping",
        f"{tmp_path}/mapping.csv",
        "--header-column",
        "Field",
        "--path-column",
        "Path",
    ]
    command += [
        "--publisher",
        "Office",
        "--uri",
        "https://office.example",
        "--prefix",
        "ocds-x",
    ]

    main([*command, "--year", "2020"])
    (release,) = read_releases(tmp_path / "out" / "pub_year=2020")
    assert (release["ocid"], release["tender"]["id"], release["tender"]["title"]) == (
        "ocds-x-T",
        "007",
        "Roads & ways",
    )
    with pytest.raises(SystemExit, match="2021"):
        main([*command, "--year", "2021"])

    (tmp_path / "mapping.csv").write_text(
        "Field,Remark,Path\n" + mapping.replace("tender/title", "tender/names/text")
    )
    with pytest.raises(
        SystemExit, match="no place for the mapped paths tender/names/text"
    ):
        main(command)
    (tmp_path / "base.json").write_text('{"properties": {"tag": {"type": "array"}}}')
    (tmp_path / "patch.json").write_text(
        '{"properties": {"tender": {"properties": {"names": {"type": "array"}}}}}'
    )
    main(
        [
            *command,
            "--schema",
            f"{tmp_path}/base.json",
            "--schema",
            f"{tmp_path}/patch.json",
        ]
    )
    main(["flatten", f"{tmp_path}/out", "--output", f"{tmp_path}/flat"])
    names_df = spark.read.parquet(f"{tmp_path}/flat/tender.names")
    assert collect_sorted_rows(names_df) == [
        ("2020.0.0.0", "2020.0.0", 0, "Roads & ways")
    ]


def test_publishes_feed_from_database_with_example_settings(tmp_path):
    write_tables(tmp_path / "purchasing")
    other_columns = [
        n
        for n in TABLE_SCHEMAS["po_lines"].names
        if n not in ("row_id", "purchasing_doc", "gross_value")
    ]
    order_line = [1, "0012", "5.50", *[None] * len(other_columns)]
    write_database(
        tmp_path / "orders-1.db",
        "Order Lines",
        ["Order Number", "Gross Value", *other_columns],
        [order_line],
    )
    main(
        [
            "publish-feeds",
            copy_example_settings("feeds.toml", tmp_path),
            "--feed",
            "direct",
            "--run-date",
            "2030-01-02",
        ]
    )
    (release,) = read_releases(tmp_path / "published" / "purchasing" / "feed=direct")
    assert (release["id"], release["contracts"][0]["value"]["amount"]) == (
        "ocds-abc123-0012-2030-01-02-0",
        5.5,
    )


def test_feeds_inherit_settings_unless_overridden():
    jobs = {
        job.feed: job
        for job in load_feed_jobs(str(EXAMPLES / "feeds.toml"), date(2025, 1, 1))
    }
    assert list(jobs) == ["direct", "limited", "outline", "undefined", "tasks"]
    assert jobs["undefined"].mapped and jobs["tasks"].selector.tables == [
        "payments",
        "task_orders",
    ]
    assert (jobs["outline"].settings.max_elements, jobs["outline"].settings.prefix) == (
        1000,
        "ocds-abc123",
    )
    assert jobs["limited"].source.inputs == {}


def test_imports_layers_catalog_and_readings_with_example_settings(spark, tmp_path):
    settings_path = copy_example_settings("indicators.toml", tmp_path)
    job = load_import_job(settings_path)
    properties = {
        "dept_code": "01",
        "dept_name": "North",
        "district_number": 7,
        "district_name": "Hill",
    }
    geometry = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}
    feature_collection = json.dumps(
        {"features": [{"properties": properties, "geometry": geometry}]}
    )
    files = {layer.path: feature_collection for layer in job.regions.layers}
    wildfire = job.datasets["wildfire"]
    files[wildfire.catalog.path] = (
        "slug,title,description,category,parent,unit,visible_on_platform\ndry-days,Días,,,,d,y\n"
    )
    files[wildfire.readings.path.replace("*", "1")] = (
        "region_code,time_period,dry-days\n01-7,2026_03,1\n01-7,2026_03,2\n"
    )
    with pytest.raises(SystemExit, match="absent: .*departments.geojson"):
        main(["import-indicators", settings_path])
    assert not Path(job.output).exists()
    for path, text in files.items():
        Path(path).parent.mkdir(exist_ok=True)
        Path(path).write_text(text, encoding="utf-8")

    main(["import-indicators", settings_path])
    table_dirs = [
        f"{job.output}/{name}"
        for name in ("regions", "datasets/wildfire/catalog", "datasets/wildfire/values")
    ]
    regions_df, catalog_df, values_df = (
        StoredTable.open(spark, table_dir).read() for table_dir in table_dirs
    )
    expected_hierarchy = [("01", "XX", 4), ("01-7", "01", 4), ("XX", None, None)]
    assert (
        collect_sorted_rows(regions_df, "code", "parent_code", "positions")
        == expected_hierarchy
    )
    assert collect_sorted_rows(catalog_df, "slug", "title", "unit_name") == [
        ("dry-days", "Días", "d")
    ]
    assert collect_sorted_rows(
        values_df, "region_code", "time_period", "slug", "reading"
    ) == [("01-7", "2026_03", "dry-days", 2.0)]

    Path(wildfire.catalog.path).write_text(
        files[wildfire.catalog.path] + "rain,Rain,,,,mm,y\n", encoding="utf-8"
    )
    Path(wildfire.readings.path.replace("*", "1")).write_text(
        "region_code,time_period,rain\n01-7,2026_03,9\n"
    )
    main(["import-indicators", settings_path])
    main(["compact", table_dirs[2]])
    assert collect_sorted_rows(
        StoredTable.open(spark, table_dirs[2]).read(), "slug", "reading"
    ) == [("dry-days", 2.0), ("rain", 9.0)]


def test_report_accepts_parameters_and_writes_table(spark, small_dir, tmp_path):
    assert "read_worksheet" not in discover_reports()
    command = [
        "report",
        "drill_down",
        "--tables",
        small_dir,
        "--output",
        f"{tmp_path}/table",
    ]
    with pytest.raises(SystemExit, match="takes: period, department"):
        main([*command, "--set", "month=2025_12"])
    main([*command, "--set", "period=2025_12"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/table").select("time_period").distinct()
    ) == [("2025_12",)]


def test_loads_and_streams_exports(spark, tmp_path):
    inbox = tmp_path / "inbox"
    make_df(
        spark,
        "notices",
        {"publication_id": "1", "tender_ref": "T", "notice_type": "call"},
    ).write.parquet(str(inbox))
    main(["load-exports", "--input", str(inbox), "--output", f"{tmp_path}/store"])
    main(
        [
            "stream",
            "tender_state",
            "--inbox",
            str(inbox),
            "--output",
            f"{tmp_path}/state",
        ]
    )
    table_paths = ("store/current", "store/deliveries", "state/table")
    current, deliveries, state = (
        StoredTable.open(spark, f"{tmp_path}/{path}") for path in table_paths
    )
    assert collect_sorted_rows(current.read(), "publication_id", "tender_ref") == [
        ("1", "T")
    ]
    assert collect_sorted_rows(deliveries.read(), "publication_id", "versions") == [
        ("1", 1)
    ]
    assert collect_sorted_rows(state.read(), "stage") == [("call",)]
