"""Remove every passage that occurs more than once in a corpus, using prefix doubling.

A window can repeat only if both of its halves do (Karp, Miller and Rosenberg, 1972). Short windows are therefore
counted first, and a window of twice the length is only built and counted where two repeated windows are adjacent.
Its hash is derived from the hashes of its halves, so the text is hashed only once and each level processes only the
candidates remaining from the previous level.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.llm.corpus import documents, map_blocks
from tenderloom.llm.hashing import (
    lengths_to_offsets,
    combine,
    range_coverage_mask,
    to_list_array,
    run_offsets,
    segment_sums,
)
from tenderloom.llm.tallies import (
    Block,
    ShuffleLayout,
    DistributedCounter,
    make_records,
)
from tenderloom.llm.words import Words, hash_windows
from tenderloom.storage import IterationCheckpoints

_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeated_substrings(
    rows: DataFrame,
    window: int = 35,
    first_window: int = 9,
    layout: ShuffleLayout = ShuffleLayout(),
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. Repeats within a document count, and all
    occurrences are removed. Returns one row per document with ``doc_id``, the remaining ``text`` with its original
    spacing, ``n_words``, ``n_removed``, and the ``removed`` word index ranges (end-exclusive).

    Doubling starts at no more than ``first_window`` words and stops at ``window`` or when no candidates remain.
    Texts shorter than ``window`` words, including empty or null ones, are left unchanged. Rows are deduplicated by
    ``doc_id`` first, so duplicate rows do not count as repeats. Rows with a null ``doc_id`` are dropped and other
    columns are ignored.
    """
    docs = documents(rows)
    checkpoints = IterationCheckpoints("repeats")
    lengths = [window]
    while lengths[0] > max(first_window, 1):
        lengths.insert(0, math.ceil(lengths[0] / 2))

    counter = DistributedCounter(docs, layout)
    repeats = checkpoints.advance(
        counter.send(docs, partial(_hash_all_windows, length=lengths[0]))
    )
    for prev_length, next_length in zip(lengths, lengths[1:]):
        if not counter.found_repeats(repeats):
            break
        repeats = checkpoints.advance(
            counter.resend(
                repeats,
                partial(
                    _extend_repeated_windows,
                    step=next_length - prev_length,
                    last=next_length == window,
                ),
            )
        )

    spans = checkpoints.advance(
        counter.receive(
            repeats,
            partial(_spans, window=window),
            f"doc_id long, removed {_SPANS_TYPE}",
        )
    )
    docs_with_spans = docs.join(spans, "doc_id", "left").withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    return map_blocks(
        docs_with_spans,
        _remove_marked_words,
        f"doc_id long, text string, n_words long, n_removed long, removed {_SPANS_TYPE}",
    )


def _hash_all_windows(rows: pa.RecordBatch, length: int) -> Block:
    words = Words(rows["text"])
    starts = words.window_starts(length)
    hashes = hash_windows(words.hashes(), range(length))[starts]
    return Block(np.asarray(rows["doc_id"]), words.counts, make_records(hashes, starts))


def _locate_repeated_windows(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return each repeated window's starting word offset within the block and the index of its document."""
    starts = block.records["place"].astype(np.int64)
    return starts, np.searchsorted(np.cumsum(block.sizes), starts, side="right")


def _extend_repeated_windows(block: Block, step: int, last: bool) -> np.ndarray:
    """Build longer candidate windows by pairing repeated windows that start ``step`` words apart.

    A hash collision only adds an extra candidate, except at the last level, which therefore uses wider hashes.
    """
    starts, doc_indices = _locate_repeated_windows(block)
    right_indices = np.minimum(np.searchsorted(starts, starts + step), len(starts) - 1)
    has_pair = (starts[right_indices] == starts + step) & (
        doc_indices[right_indices] == doc_indices
    )
    left = block.records["key"][has_pair]
    right = block.records["key"][right_indices[has_pair]]
    return make_records(
        combine(left, right),
        starts[has_pair],
        combine(~right, left) >> np.uint64(32) if last else 0,
    )


def _spans(block: Block, window: int) -> dict:
    starts, doc_indices = _locate_repeated_windows(block)
    starts -= lengths_to_offsets(block.sizes)[doc_indices]
    span_offsets = run_offsets(
        doc_indices, np.cumsum(np.diff(starts, prepend=0) > window)
    )
    spans = pa.StructArray.from_arrays(
        [starts[span_offsets[:-1]], starts[span_offsets[1:] - 1] + window],
        ["start", "end"],
    )
    doc_offsets = run_offsets(span_doc_indices := doc_indices[span_offsets[:-1]])
    return {
        "doc_id": block.doc_ids[span_doc_indices[doc_offsets[:-1]]],
        "removed": to_list_array(spans, doc_offsets),
    }


def _remove_marked_words(rows: pa.RecordBatch) -> dict:
    """Remove the words in the ``removed`` spans, along with their trailing whitespace."""
    words = Words(rows["text"])
    spans = rows["removed"].flatten()
    doc_indices = np.repeat(
        np.arange(len(rows)),
        span_counts := np.asarray(pc.list_value_length(rows["removed"])),
    )
    start_words, end_words = (
        np.asarray(spans.field(name)) + words.bounds[doc_indices]
        for name in ("start", "end")
    )
    end_bytes = np.minimum(
        np.append(words.starts, len(words.data))[end_words],
        words.text_bounds[doc_indices + 1],
    )

    remaining_bytes = np.frombuffer(words.data, np.uint8)[
        ~range_coverage_mask(words.starts[start_words], end_bytes, len(words.data))
    ]
    offsets = words.text_bounds - lengths_to_offsets(
        segment_sums(
            end_bytes - words.starts[start_words], lengths_to_offsets(span_counts)
        )
    )
    return {
        "doc_id": rows["doc_id"],
        "text": pa.StringArray.from_buffers(
            len(rows),
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(remaining_bytes),
        ),
        "n_words": words.counts,
        "n_removed": segment_sums(
            end_words - start_words, lengths_to_offsets(span_counts)
        ),
        "removed": rows["removed"],
    }
