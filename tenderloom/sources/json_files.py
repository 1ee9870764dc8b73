"""Read and write JSON documents of any size without loading a large one into a single row or task.

Spark parses a multiline document in a single task. This module reads large documents in parallel, by byte range. The
number of quotes before a range determines whether it starts inside a string, and the ranges' skeletons locate the
element boundaries (:mod:`tenderloom.sources.skeletons`). The text between two split points is then wrapped into a small
document with the same structure, a *chunk*, which Spark's built-in parser can handle. All file access goes through
Spark's readers, so any storage backend works.
"""

import json
from bisect import bisect_right
from collections.abc import Collection, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructType

from tenderloom.functions.text import column
from tenderloom.schemas import STRING, LONG, record
from tenderloom.session import get_shuffle_partitions
from tenderloom.sources.skeletons import (
    SplitPoint,
    count_quotes,
    find_split_points,
    skeleton,
)
from tenderloom.storage import materialize

MAX_UNSPLIT_BYTES_SETTING = "spark.tenderloom.wholeDocumentBytes"
DEFAULT_MAX_UNSPLIT_BYTES = 16 << 20

_BLOCKS_PER_UNSPLIT_DOCUMENT = 8
_BLOCK_KEY = ["document", "split", "block"]
_CHUNK_KEY = ["file", "chunk", "first_position", "piece"]
_BLOCK_SCHEMA = record(
    **dict.fromkeys(_BLOCK_KEY, LONG), size=LONG, quotes=LONG, content=BinaryType()
)
_SLICE_SCHEMA = record(
    **dict.fromkeys(
        [*_BLOCK_KEY, "chunk", "first_position", "piece", "skip", "take"], LONG
    ),
    **dict.fromkeys(["file", "opening", "closing"], STRING),
)
# These options make the CSV writer emit JSON lines verbatim. Unlike the text writer, it can set the file extension.
_RAW_JSON_WRITE_OPTIONS = {
    "extension": "json",
    "sep": "\x01",
    "quote": "",
    "escapeQuotes": False,
}


def scan_chunks(
    spark: SparkSession,
    paths: Sequence[str],
    array_field: str,
    keys: Collection[str] = (),
) -> DataFrame:
    """Read the UTF-8 documents under ``paths`` as rows of ``file``, ``first_position``, ``piece`` and JSON ``text``.

    A small document yields one row, flagged ``whole``. A large one is split into valid JSON chunks between the elements
    of ``array_field``, and ``first_position`` is the index of a chunk's first element. If ``keys`` is given, an
    oversized element is split across chunks into pieces that repeat those fields and can be merged by id. A chunk that
    starts with a continuation piece has an increasing sequence number in ``piece``. A malformed large document raises
    an error.
    """
    max_unsplit_bytes = int(
        spark.conf.get(MAX_UNSPLIT_BYTES_SETTING, str(DEFAULT_MAX_UNSPLIT_BYTES))
    )
    file = F.col("_metadata.file_path").alias("file")
    is_large = F.col("_metadata.file_size") > max_unsplit_bytes
    documents = spark.read.text(list(paths), wholetext=True, recursiveFileLookup=True)
    text = F.ltrim("value", F.lit("\N{BYTE ORDER MARK}")).alias("text")
    position_cols = [
        F.lit(value).cast(LONG).alias(name)
        for name, value in {"first_position": 0, "piece": None}.items()
    ]
    small_documents = documents.where(~is_large).select(
        file, *position_cols, text, F.lit(True).alias("whole")
    )

    # Use an opening brace as the line separator so that files are splittable regardless of their formatting.
    segments = spark.read.text(
        list(paths), lineSep="{", recursiveFileLookup=True
    ).where(is_large)
    if segments.isEmpty():
        return small_documents
    document_id = F.xxhash64(file).alias("document")
    split_offset = F.col("_metadata.file_block_start").alias("split")
    assemble = partial(
        _assemble_blocks,
        block_bytes=max(1, max_unsplit_bytes // _BLOCKS_PER_UNSPLIT_DOCUMENT),
    )
    blocks = segments.select(
        document_id, split_offset, F.col("value").cast("binary")
    ).mapInArrow(assemble, _BLOCK_SCHEMA)
    files = (
        spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
        .where(is_large)
        .select(document_id, file)
    )
    chunks = _blocks_to_chunks(
        materialize(blocks, "blocks", long_rows=True),
        files,
        array_field,
        keys,
        max_unsplit_bytes,
    )
    return small_documents.union(chunks.withColumn("whole", F.lit(False)))


def explode_chunks(
    chunks: DataFrame, schema: StructType, array_field: str, output_col: str
) -> DataFrame:
    """Explode ``array_field`` into one row per element, in ``output_col``, with its ``position`` in the document.

    ``schema`` is the document schema, and its other fields also become columns. Text that does not match it raises
    an error.
    """
    # Spark stops parsing after the first value. Wrap the text in brackets so that a second document raises an error
    # instead of being silently dropped.
    documents = F.from_json(
        F.concat(F.lit("["), "text", F.lit("]")),
        ArrayType(schema),
        {"mode": "FAILFAST"},
    )
    parsed = chunks.withColumn("text", F.explode_outer(documents))
    # Extract the other fields first, or every exploded row would carry a copy of the whole document.
    other_fields = {
        field: F.col("text")[field] for field in schema.names if field != array_field
    }
    flattened = parsed.withColumns(other_fields | {"text": F.col("text")[array_field]})
    # An outer explode prevents Spark from parsing each chunk a second time to filter out empty arrays.
    elements = flattened.select(
        "*", F.posexplode_outer("text").alias("position", output_col)
    )
    position = F.col("position")
    position_cols = {
        "position": F.col("first_position") + position,
        "piece": F.when(position == 0, F.col("piece")),
    }
    return (
        elements.where(position.isNotNull())
        .withColumns(position_cols)
        .drop("first_position", "text")
    )


def infer_schema(chunks: DataFrame) -> StructType:
    """Infer the JSON schema of the ``text`` column in a single pass over all rows."""
    spark = chunks.sparkSession
    json_dataset = getattr(chunks.select("text")._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(
        spark.read.option("mode", "FAILFAST")._jreader.json(json_dataset), spark
    ).schema


def extract_partition_value(name: str, file: Column | str) -> Column:
    """Extract the value of the innermost ``name=value`` folder in the ``file`` path, or null if there is none."""
    value = F.get(F.regexp_extract_all(file, F.lit(rf"\A.*/\Q{name}\E=([^/]*)/")), 0)
    # The value is escaped twice: once in the folder name and again in the file URI.
    for _ in range(2):
        value = F.coalesce(
            F.try_url_decode(F.replace(value, F.lit("+"), F.lit("%2B"))), value
        )
    return F.nullif(value, F.lit("__HIVE_DEFAULT_PARTITION__"))


def write_raw_json(writer: DataFrameWriter, folder: str) -> None:
    """Write the only data column of ``writer``, which must hold single-line JSON, to ``.json`` files."""
    writer.options(**_RAW_JSON_WRITE_OPTIONS).csv(folder)


def sink_fragments(
    fragments: DataFrame,
    folder: str,
    document_col: str,
    order_by: Sequence[str],
    text: Column | str = "text",
) -> None:
    """Write one file per ``document_col`` partition, containing the rows' ``text`` in ascending ``order_by`` order.

    Spark sorts the fragments, spilling to disk if necessary, and streams them into the file.
    """
    repartitioned = fragments.repartition(document_col).withColumn("text", column(text))
    sorted_fragments = repartitioned.sortWithinPartitions(
        document_col, *order_by
    ).select(document_col, "text")
    options = {
        "maxRecordsPerFile": 0,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    write_raw_json(
        sorted_fragments.write.partitionBy(document_col).options(**options), folder
    )


def _assemble_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble brace-delimited text segments into blocks, numbered within each file split."""
    for (document_id, split_offset), runs in groupby(
        _runs(batches, block_bytes), itemgetter(0, 1)
    ):
        for block_index, (_, block_runs) in enumerate(groupby(runs, itemgetter(2))):
            block = (b"{" if split_offset or block_index else b"") + b"{".join(
                run[3] for run in block_runs
            )
            row = [
                document_id,
                split_offset,
                block_index,
                len(block),
                count_quotes(block),
                block,
            ]
            yield pa.record_batch([[value] for value in row], _BLOCK_SCHEMA.names)


def _runs(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, int, int, bytes]]:
    """Concatenate each batch's consecutive segments that share a document, a split and a ``block_bytes`` bucket."""
    bytes_read = [0]
    for batch in filter(len, batches):
        bytes_read = bytes_read[-1] + np.cumsum(
            pc.binary_length(batch["value"]).to_numpy() + 1
        )
        group_keys = np.stack(
            [
                batch["document"].to_numpy(),
                batch["split"].to_numpy(),
                bytes_read // block_bytes,
            ],
            axis=1,
        )
        bounds = [
            0,
            *np.flatnonzero(np.diff(group_keys, axis=0).any(axis=1)) + 1,
            len(batch),
        ]
        texts = pc.binary_join(
            pa.ListArray.from_arrays(bounds, batch["value"].cast(pa.binary())), b"{"
        )
        yield from (
            (*group_keys[first_row].tolist(), text.as_py())
            for first_row, text in zip(bounds, texts)
        )


def _blocks_to_chunks(
    blocks: DataFrame,
    files: DataFrame,
    array_field: str,
    keys: Collection[str],
    max_unsplit_bytes: int,
) -> DataFrame:
    """Build chunks from materialized blocks. One task holds a document's skeleton, a few hundred bytes per block."""
    preceding_window = (
        Window.partitionBy("document")
        .orderBy("split", "block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start, quote_count = (
        F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
        for name in ("size", "quotes")
    )
    block_states = blocks.select(
        *_BLOCK_KEY, start.alias("start"), (quote_count % 2 == 1).alias("in_string")
    )

    def compute_skeletons(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_skeletons = map(
                skeleton,
                *[
                    batch[name].to_pylist()
                    for name in ("content", "start", "in_string")
                ],
            )
            yield batch.set_column(
                batch.schema.get_field_index("content"),
                "content",
                pa.array(block_skeletons, pa.binary()),
            )

    blocks_with_state = blocks.join(
        materialize(block_states, "block_states"), _BLOCK_KEY
    )
    skeletons = blocks_with_state.mapInArrow(
        compute_skeletons, blocks_with_state.schema
    ).join(files.distinct(), "document")
    slices = skeletons.groupBy("document").applyInArrow(
        lambda group: _compute_chunk_slices(
            group, array_field, keys, max_unsplit_bytes
        ),
        _SLICE_SCHEMA,
    )

    slice_text = F.substring(
        "content", (F.col("skip") + 1).cast("int"), F.col("take").cast("int")
    ).cast("string")
    part = F.struct(
        "split", "block", F.concat("opening", slice_text, "closing").alias("text")
    ).alias("part")
    parts = blocks.join(materialize(slices, "slices"), _BLOCK_KEY).select(
        *_CHUNK_KEY, part
    )
    # A fixed partition count prevents AQE from coalescing chunks, which compress well but are slow to parse.
    repartitioned = parts.repartition(
        get_shuffle_partitions(blocks.sparkSession), "file", "chunk"
    )
    text = F.array_join(F.sort_array(F.collect_list("part"))["text"], "").alias("text")
    return repartitioned.groupBy(*_CHUNK_KEY).agg(text).drop("chunk")


def _compute_chunk_slices(
    skeletons: pa.Table, array_field: str, keys: Collection[str], max_unsplit_bytes: int
) -> pa.Table:
    """Compute the byte ranges within a document's blocks that make up each chunk."""
    blocks = skeletons.sort_by(
        [("split", "ascending"), ("block", "ascending")]
    ).to_pylist()
    try:
        document = json.loads(b"".join(block["content"] for block in blocks))
    except ValueError as error:
        raise ValueError(
            f"{blocks[0]['file']} is not one whole JSON document"
        ) from error
    starts = [block["start"] for block in blocks]
    slices = []
    if isinstance(document, dict) and array_field in document:
        split_points = (
            find_split_points(document, array_field, keys, max_unsplit_bytes)
            if isinstance(document[array_field], list)
            else []
        )
        for chunk_index, (left, right) in enumerate(
            pairwise(
                [
                    SplitPoint(-1),
                    *split_points,
                    SplitPoint(starts[-1] + blocks[-1]["size"]),
                ]
            )
        ):
            first = bisect_right(starts, left.offset + 1) - 1
            last = bisect_right(starts, right.offset - 1) - 1
            for block_index, block in enumerate(blocks[first : last + 1], first):
                skip = max(0, left.offset + 1 - block["start"])
                take = min(block["size"], right.offset - block["start"]) - skip
                affixes = {
                    "opening": left.opening * (block_index == first),
                    "closing": right.closing * (block_index == last),
                }
                chunk_fields = {
                    "chunk": chunk_index,
                    "first_position": left.position,
                    "piece": chunk_index if left.inner else None,
                }
                slices.append(
                    block | affixes | chunk_fields | {"skip": skip, "take": take}
                )
    return pa.Table.from_pylist(slices, to_arrow_schema(_SLICE_SCHEMA))
