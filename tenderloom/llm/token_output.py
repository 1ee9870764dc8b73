"""Write a tokenized corpus to seekable files, and read it back in full or by document id.

The output directory holds the token files and a Parquet ``manifest``, which is written last. Each file is renamed
to its final name only once it is complete, so failed or duplicate task attempts are safe.
"""

import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderloom.llm.corpus import (
    split_into_blocks,
    id_and_text_columns,
    total_text_bytes,
)
from tenderloom.llm.encoding import Encoder
from tenderloom.llm.hashing import lengths_to_offsets
from tenderloom.llm.token_files import TokenFileReader, TokenFileWriter
from tenderloom.operators.ordered import OrderedGroups
from tenderloom.session import session_settings
from tenderloom.storage import find_any_entry, to_qualified_uri, materialize, store

_BLOCK_BYTES = 1 << 20
# Keep Arrow batches small: several copies of each are held off-heap just when the sort has filled the heap.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BLOCK_BYTES)}
_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, documents long, tokens long"
)


def write_tokens(
    df: DataFrame,
    token_dir: str,
    tokenizer_file: str,
    end_id: int,
    text_bytes_per_file: int = 256 << 20,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write the token ids in ``doc_id`` order to a new ``token_dir``.

    Returns the manifest: ``file``, ``first_doc_id``, ``last_doc_id``, ``documents``, ``tokens``, and ``start``, the
    file's global token offset. Each file covers about ``text_bytes_per_file`` of text, or less if needed to use all
    cores. The directory can be on any filesystem that both Spark and Arrow can access.

    A null or empty text is written as just ``end_id``. Rows with a duplicate ``doc_id`` are all written, ordered by
    text, because a data mix repeats documents intentionally. Rows with a null ``doc_id`` are dropped, and other
    columns are ignored.
    """
    spark = df.sparkSession
    docs = df.select(*id_and_text_columns()).dropna(subset="doc_id")
    if find_any_entry(spark, token_dir):
        raise FileExistsError(f"{token_dir} is not empty")
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    if not 0 <= end_id < Encoder(tokenizer_json.value).vocabulary_size:
        raise ValueError(f"The tokenizer has no id {end_id}")
    base_uri = to_qualified_uri(spark, token_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = split_into_blocks(batches, _BLOCK_BYTES)
        if (first_block := next(blocks, None)) is not None:
            filename = f"tokens-{TaskContext.get().partitionId():07}.zst"
            stats = _write_file(
                f"{base_uri}/{filename}",
                chain([first_block], blocks),
                Encoder(tokenizer_json.value),
                end_id,
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "file": filename,
                        "first_doc_id": first_block["doc_id"][0].as_py(),
                        **stats,
                    }
                ]
            )

    file_count = max(
        math.ceil(total_text_bytes(docs) / text_bytes_per_file),
        spark.sparkContext.defaultParallelism,
    )
    sorted_docs = docs.repartitionByRange(file_count, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with session_settings(spark, _ARROW_BATCH_CONF):
        file_stats = materialize(
            sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA), "token_files"
        )
    manifest = OrderedGroups(file_stats, [], ["first_doc_id"]).running_total(
        file_stats, "tokens", "start"
    )
    return store(
        manifest.withColumn("start", F.col("start") - F.col("tokens")),
        f"{token_dir}/manifest",
    )


def audit_tokens(spark: SparkSession, token_dir: str) -> DataFrame:
    """Decompress and verify every frame, using one task per file.

    Returns one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens``, and ``ids_crc32``,
    the CRC-32 of its token ids as little-endian 32-bit integers.
    """
    base_uri = to_qualified_uri(spark, token_dir)
    manifest = spark.read.parquet(f"{token_dir}/manifest")

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open_input_file(f"{base_uri}/{entry['file']}") as stream:
                reader = TokenFileReader(stream)
                stats = [
                    (len(ids), zlib.crc32(ids.astype("<u4")))
                    for ids in reader.frames(0, len(reader.doc_ids))
                ]
            lengths, checksums = np.array(stats, np.int64).T
            starts = entry["start"] + lengths_to_offsets(lengths)[:-1]
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids,
                    "start": starts,
                    "n_tokens": lengths,
                    "ids_crc32": checksums,
                }
            )

    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "first_doc_id"
    )
    return partitioned_manifest.mapInArrow(
        audit_partition, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def fetch_tokens(
    spark: SparkSession, token_dir: str, doc_ids: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(doc_id, token_ids)`` for a small set of documents in ``doc_id`` order, reading only their frames."""
    requested_ids = sorted(set(doc_ids))
    base_uri = to_qualified_uri(spark, token_dir)
    id_range = F.col("first_doc_id"), F.col("last_doc_id")
    in_range = F.exists(
        F.lit(requested_ids).cast("array<long>"),
        lambda doc_id: doc_id.between(*id_range),
    )
    for (filename,) in sorted(
        spark.read.parquet(f"{token_dir}/manifest")
        .filter(in_range)
        .select("file")
        .collect()
    ):
        with _open_input_file(f"{base_uri}/{filename}") as stream:
            reader = TokenFileReader(stream)
            yield from (
                (doc_id, token_ids)
                for doc_id in requested_ids
                for token_ids in reader.find(doc_id)
            )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        "s3:" + uri.removeprefix("s3a:") if uri.startswith("s3a:") else uri
    )


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _write_file(
    uri: str, blocks: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> dict:
    fs, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    end_token = np.array(end_id, encoder.id_type).tobytes()
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}.unfinished"
    stats = {"last_doc_id": 0, "documents": 0, "tokens": 0}
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BLOCK_BYTES
    ) as stream:
        writer = TokenFileWriter(stream, len(end_token))
        for block in blocks:
            for doc_id, token_ids in zip(
                block["doc_id"].to_pylist(), encoder.encode(block["text"])
            ):
                writer.add(doc_id, token_ids + end_token)
                stats["last_doc_id"] = doc_id
                stats["documents"] += 1
                stats["tokens"] += len(token_ids) // len(end_token) + 1
        writer.finish()
    fs.move(temp_path, path)
    return stats
