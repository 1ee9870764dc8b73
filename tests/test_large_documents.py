"""Tests for JSON documents too large for a single row: chunked reads, merging by id and streaming writes."""

import json
import random
from dataclasses import replace
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tenderloom.cli import main
from tenderloom.plans.feeds import queries
from tenderloom.session import session_settings
from tenderloom.sources.geojson import scan_geojson
from tenderloom.sources.json_files import (
    MAX_UNSPLIT_BYTES_SETTING,
    extract_partition_value,
    scan_chunks,
    sink_fragments,
)
from tenderloom.sources.packages import scan_release_pieces
from tenderloom.sources.skeletons import (
    SplitPoint,
    count_quotes,
    find_split_points,
    skeleton,
)
from tests.merge_rules import merge_by_id
from tests.support import collect_plan_nodes, collect_sorted_rows

SMALL_SPLIT_SETTINGS = {
    MAX_UNSPLIT_BYTES_SETTING: "2000",
    "spark.sql.files.maxPartitionBytes": "4096",
}
JSON_SYNTAX_FRAGMENTS = [
    "{",
    "}",
    '"',
    "\\",
    '"},{"',
    "[",
    "]",
    ",",
    ":",
    "é😀",
    "\n",
    '\\"{',
]

texts = st.lists(st.sampled_from(JSON_SYNTAX_FRAGMENTS), max_size=4).map("".join)
scalars = texts | st.integers(0, 9) | st.booleans()


def with_ids(objects):
    """Add a sequential id to each object, alternating between the last and first key position."""
    return [
        {"id": n} | members if n % 2 else members | {"id": n}
        for n, members in enumerate(objects)
    ]


objects = st.recursive(
    st.dictionaries(
        texts, scalars | st.lists(scalars, min_size=1, max_size=2), max_size=3
    ),
    lambda children: st.dictionaries(
        texts,
        scalars | children | st.lists(children, max_size=5).map(with_ids),
        max_size=3,
    ),
    max_leaves=12,
)


@given(
    st.lists(objects, max_size=6).map(with_ids),
    objects,
    st.sampled_from([None, 1]),
    st.randoms(),
)
@settings(max_examples=300, deadline=None)
def test_chunks_are_valid_json_and_merge_into_original(elements, header, indent, rng):
    text = json.dumps(
        {"a": "{", "other": [header] * 2, "items": elements, "z": 1},
        indent=indent,
        ensure_ascii=False,
    )
    data = text.encode()
    block_offsets = [
        0,
        *[
            offset
            for offset, byte in enumerate(data)
            if byte == ord("{") and rng.random() < 0.4
        ],
    ]
    blocks = [data[start:end] for start, end in pairwise([*block_offsets, len(data)])]
    starts_in_string = [
        quote_count % 2 == 1
        for quote_count in accumulate(map(count_quotes, blocks), initial=0)
    ]
    parsed_skeleton = json.loads(
        b"".join(map(skeleton, blocks, block_offsets, starts_in_string))
    )
    split_points = (
        find_split_points(parsed_skeleton, "items", ["id"], whole_bytes=0)
        if parsed_skeleton and parsed_skeleton["items"]
        else []
    )

    merged = {}
    for left, right in pairwise([SplitPoint(-1), *split_points, SplitPoint(len(data))]):
        chunk = json.loads(
            left.opening + data[left.offset + 1 : right.offset].decode() + right.closing
        )
        assert (chunk["a"], chunk["z"]) == ("{", 1)
        for position, fragment in enumerate(chunk["items"], left.position):
            assert fragment["id"] == position
            merged[position] = merge_by_id(merged.get(position), fragment)
    assert list(merged.values()) == elements


def make_feature_collection(num_features):
    rng = random.Random(3)
    ring = [[-71.123456789012345, 0], [2, 0], [2, 3], [-71.123456789012345, 0]]
    features = [
        {
            "id": feature_id,
            "properties": {
                "name": "".join(rng.choices(JSON_SYNTAX_FRAGMENTS, k=6)),
                "nested": [{"a": 1}, {"b": 2}],
            },
            "geometry": {
                "type": "Polygon",
                "coordinates": [ring] * rng.choice([1, 1, 1, 80]),
            },
        }
        for feature_id in range(num_features)
    ]
    return {
        "links": [{"features": [{"id": "no feature"}]}] * 40,
        "features": features,
        "type": "FeatureCollection",
    }


@pytest.mark.parametrize(("indent", "encoding"), [(None, "utf-8"), (1, "utf-8-sig")])
def test_geojson_read_split_across_tasks_matches_unsplit_read(
    spark, tmp_path, indent, encoding
):
    document = make_feature_collection(120)
    file = tmp_path / "one layer.geojson"
    file.write_text(
        json.dumps(document, indent=indent, ensure_ascii=False), encoding=encoding
    )
    unsplit_rows = collect_sorted_rows(scan_geojson(spark, str(file)))
    names = [feature["properties"]["name"] for feature in document["features"]]
    assert [(row[1], row[3]["name"]) for row in unsplit_rows] == list(enumerate(names))

    with session_settings(
        spark,
        SMALL_SPLIT_SETTINGS
        | {"fs.viewfs.mounttable.maps.link./data": tmp_path.parent.as_uri()},
    ):
        features_df = scan_geojson(
            spark, f"viewfs://maps/data/{tmp_path.name}"
        ).withColumn("task", F.spark_partition_id())
        split_rows = collect_sorted_rows(features_df.drop("file"))
    assert [row[:-1] for row in split_rows] == [row[1:] for row in unsplit_rows]
    assert len({row[-1] for row in split_rows}) > 4


def test_truncated_large_document_raises(spark, tmp_path):
    # Deliberately truncate a synthetic document by dropping its closing brace.
    (tmp_path / "layer.geojson").write_text(
        json.dumps(make_feature_collection(20))[:-1]
    )
    with session_settings(spark, SMALL_SPLIT_SETTINGS), pytest.raises(
        PythonException, match="layer.geojson is not"
    ):
        scan_geojson(spark, str(tmp_path))


def test_file_with_multiple_documents_raises_instead_of_partial_read(spark, tmp_path):
    (tmp_path / "layers.json").write_text(
        f"{json.dumps(make_feature_collection(1))}\n" * 2
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        scan_geojson(spark, str(tmp_path)).collect()


def test_fragments_are_streamed_in_order_into_one_file_per_document(spark, tmp_path):
    names = ["a b", "50%+/é", "c"]
    position = F.col("id")
    text = (
        F.when(position == 0, F.lit('{"items":["\\",#"'))
        .when(position == 999, "]}")
        .otherwise(F.concat(F.lit(","), "id"))
    )
    fragments_df = spark.range(1000).select(
        F.explode(F.lit(names)).alias("name"), "id", text.alias("text")
    )
    sink_fragments(fragments_df.repartition(7), str(tmp_path / "out"), "name", ["id"])
    written_rows = collect_sorted_rows(
        scan_chunks(spark, [str(tmp_path / "out")], "items").select(
            extract_partition_value("name", "file"), "text"
        )
    )
    assert [(name, json.loads(text)) for name, text in written_rows] == [
        (name, {"items": ['",#', *range(1, 999)]}) for name in sorted(names)
    ]


def test_cli_flattens_and_diffs_yearly_packages_and_rejects_missing_directories(
    spark, tmp_path
):
    def write_package(directory, year, **last_release):
        items = [{"id": str(n), "quantity": n} for n in range(300)]
        releases = [
            {"ocid": f"{year}-{n}", "tender": {"items": items[: 300 if n == 3 else 1]}}
            for n in range(40)
        ]
        (tmp_path / directory).mkdir(exist_ok=True)
        (tmp_path / directory / f"{year}.json").write_text(
            json.dumps({"releases": [*releases, last_release]}, indent=2)
        )

    write_package("old", 2021, ocid="both", title="Before")
    write_package("new", 2021, ocid="both", title="After")
    write_package("new", 2022, ocid="later")
    with session_settings(spark, {MAX_UNSPLIT_BYTES_SETTING: "8000"}):
        main(["flatten", f"{tmp_path}/new", "--output", f"{tmp_path}/flat"])
    releases_df, items_df = (
        spark.read.parquet(f"{tmp_path}/flat/{name}")
        for name in ("releases", "tender.items")
    )
    assert ("2022.json.40", "later") in collect_sorted_rows(releases_df, "_row", "ocid")
    joined_df = items_df.join(
        releases_df.withColumnRenamed("_row", "_parent_row"), "_parent_row"
    )
    assert collect_sorted_rows(joined_df.filter("ocid = '2021-3'"), "quantity") == [
        (n,) for n in range(300)
    ]
    assert items_df.count() == joined_df.count() == 2 * (39 + 300)

    main(
        [
            "diff-feeds",
            f"{tmp_path}/old",
            f"{tmp_path}/new",
            "--output",
            f"{tmp_path}/diff",
        ]
    )
    change_counts_df = (
        spark.read.parquet(f"{tmp_path}/diff/processes").groupBy("change").count()
    )
    assert collect_sorted_rows(change_counts_df) == [
        ("added", 41),
        ("changed", 1),
        ("unchanged", 40),
    ]
    for command in (["diff-feeds", f"{tmp_path}/old"], ["flatten"]):
        with pytest.raises(SystemExit, match="no folder of packages at .*mistyped"):
            main(
                [*command, f"{tmp_path}/mistyped", "--output", f"{tmp_path}/unwritten"]
            )
    assert not (tmp_path / "unwritten").exists()


def test_exploded_release_rows_do_not_retain_package_array(spark, tmp_path):
    (tmp_path / "package.json").write_text(
        json.dumps({"uri": "u", "releases": [{"ocid": "A"}, {"ocid": "B"}]})
    )
    releases_df = scan_release_pieces(spark, [str(tmp_path)]).select(
        "uri", "packageNumber", "position", "release"
    )
    assert collect_sorted_rows(releases_df) == [
        ("u", None, 0, ("A",)),
        ("u", None, 1, ("B",)),
    ]
    node_schemas = [
        node.schema().simpleString() for node in collect_plan_nodes(releases_df)
    ]
    assert not [
        schema for schema in node_schemas if "release:" in schema and "array<" in schema
    ]
