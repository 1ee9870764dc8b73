"""Encode and decode a corpus with a byte-level BPE model. Neither operation needs a shuffle.

Each task streams its documents through a single encoder or decoder in fixed-size chunks. Apart from a document's
own text and ids, memory usage is therefore independent of text and word length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderloom.llm.bpe_merges import MergeList
from tenderloom.llm.bpe_streams import StreamDecoder, StreamEncoder
from tenderloom.llm.corpus import split_into_blocks, split_batch_by_size, documents
from tenderloom.llm.hashing import lengths_to_offsets, to_list_array
from tenderloom.llm.words import flatten_utf8

CHUNK_SIZE = 1 << 20
"""Number of bytes fed to the encoder, or ids fed to the decoder, per call."""


def encode_documents(
    df: DataFrame,
    merges: MergeList,
    added_tokens: bool = True,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id`` and token ``ids``, matching ``tokenizers`` without special tokens inserted.

    If ``added_tokens`` is false, added token strings are treated as plain text. Null or empty texts produce no ids,
    and invalid UTF-8 is replaced with U+FFFD. Rows are deduplicated by ``doc_id``, rows with a null ``doc_id`` are
    dropped, and other columns are ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = StreamEncoder(merges, added_tokens)
        for block in split_into_blocks(batches, chunk_size):
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "ids": encode_texts(block["text"], encoder, chunk_size),
                }
            )

    return sanitize_utf8(df).mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode_documents(
    encoded_df: DataFrame, merges: MergeList, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, including special tokens. Other columns are preserved.

    Null or empty arrays decode to the empty string. Null and unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD. Duplicate rows are kept, and an existing ``text`` column is overwritten.
    """
    passthrough_schema = encoded_df.drop("ids", "text").schema

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = StreamDecoder(merges)
        for batch in batches:
            for block in split_batch_by_size(
                batch, pc.list_value_length(batch["ids"]), chunk_size
            ):
                yield block.append_column(
                    "text", _decode_lists(block["ids"], decoder, chunk_size)
                ).drop_columns("ids")

    input_df = encoded_df.drop("text").withColumn("ids", F.coalesce("ids", F.array()))
    return input_df.mapInArrow(
        decode_batches, StructType(list(passthrough_schema)).add("text", "string")
    )


def sanitize_utf8(df: DataFrame) -> DataFrame:
    """Return the deduplicated documents with invalid UTF-8 replaced by U+FFFD."""
    return documents(df).withColumn("text", F.make_valid_utf8("text"))


def encode_texts(
    texts: pa.Array, encoder: StreamEncoder, chunk_size: int = CHUNK_SIZE
) -> pa.ListArray:
    """Encode an array of non-null texts into one list of token ids per text."""
    data, offsets = flatten_utf8(texts)
    ids, id_offsets, num_emitted = [], [[0]], 0
    for start, ends in _iter_chunks(offsets, chunk_size):
        stable_ids, end_offsets = encoder.feed(data[start : start + chunk_size], ends)
        ids.append(stable_ids)
        id_offsets.append(num_emitted + end_offsets)
        num_emitted += len(stable_ids)
    return to_list_array(np.concatenate(ids), np.concatenate(id_offsets))


def _decode_lists(
    id_lists: pa.ListArray, decoder: StreamDecoder, chunk_size: int
) -> pa.Array:
    ids = np.asarray(id_lists.flatten().fill_null(-1))
    text_parts = [[]]
    for start, ends in _iter_chunks(
        lengths_to_offsets(np.asarray(id_lists.value_lengths())), chunk_size
    ):
        continuation, *new_texts = decoder.feed(ids[start : start + chunk_size], ends)
        text_parts[-1].append(continuation)
        text_parts += [[part] for part in new_texts]
    return pa.array(map("".join, text_parts[:-1]), pa.string())


def _iter_chunks(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's start offset and the chunk-relative offsets at which segments end within it."""
    starts = np.arange(0, max(offsets[-1], 1), chunk_size)
    ends = offsets[1:]
    for start, chunk_ends in zip(
        starts.tolist(), np.split(ends, np.searchsorted(ends, starts[1:], side="right"))
    ):
        yield start, chunk_ends - start
