"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A *seed* is the hash of the words that a mask selects from a window. Masked-out words are ignored, so a passage
with some words substituted still shares seeds with its original. Documents and benchmark items are joined on seed,
each match yields a candidate alignment of an item with a document span, and candidates are verified word by word.
"""

import logging
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.llm.corpus import split_batch_by_size, documents, map_blocks
from tenderloom.llm.hashing import (
    lengths_to_offsets,
    range_coverage_mask,
    to_list_array,
    mix64,
    segment_ids,
    run_offsets,
    to_signed,
    unsigned,
)
from tenderloom.llm.words import (
    PUNCTUATION,
    WHITESPACE,
    Words,
    hash_windows,
    byte_membership_mask,
    flatten_utf8,
)
from tenderloom.operators.skew import detect_hot_keys, salted_join
from tenderloom.storage import materialize

logger = logging.getLogger(__name__)

# Scripts written without spaces between words, and their punctuation.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
_FULLWIDTH_PUNCTUATION_PATTERN = r"[\x{3000}-\x{3003}\x{3008}-\x{3011}！（），．：；？]"
_LONG_UTF8_LEAD_BYTES = bytes(range(0xE0, 0x100))

_SIEVE_CELLS, _SIEVE_PROBES = 1 << 19, 4
_MAX_WORDS_PER_BATCH = 1 << 20
_SEEDS_SCHEMA = "words array<long>, seeds array<struct<seed: long, place: long>>"
_OVERLAPS_SCHEMA = (
    "doc_id long, item long, first_word long, end_word long, matched_words long"
)


@dataclass(frozen=True)
class OverlapRule:
    """Matching criteria: an overlap is ``window`` aligned words with at most ``substitutions`` mismatches.

    Items shorter than ``window`` must match in full, with at most ``short_substitutions`` mismatches. Items shorter
    than ``min_item_words`` must match exactly, and items shorter than ``min_exact_words`` are skipped because they
    could match by chance. Case and punctuation are ignored. In scripts without spaces, each character is a word.

    ``masks`` must be lossless: for any placement of the substitutions, at least one mask must avoid them all. The
    same applies to ``short_masks``, which select fewer words and are therefore used only for short items.
    """

    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8
    masks: tuple[str, ...] = ("11110111", "1100101111", "11011001011")
    short_substitutions: int = 1
    short_masks: tuple[str, ...] = ("111111", "11001111", "11110011")
    min_exact_words: int = 8

    def __post_init__(self):
        _validate_lossless_masks(self.masks, self.window, self.substitutions)
        if self.min_item_words < self.window:
            _validate_lossless_masks(
                self.short_masks, self.min_item_words, self.short_substitutions
            )

    def masks_by_length(self) -> list[tuple[str, range]]:
        """Return each mask with the range of item lengths it applies to."""
        mask_groups = [
            (self.masks, range(max(self.window, self.min_item_words), 2**31)),
            (self.short_masks, range(self.min_item_words, self.window)),
            (
                ["1" * self.min_exact_words],
                range(self.min_exact_words, self.min_item_words),
            ),
        ]
        return [
            (mask, lengths)
            for masks, lengths in mask_groups
            for mask in masks
            if lengths
        ]


def _mask_offsets(mask: str) -> list[int]:
    """Return the offsets selected by a mask."""
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _validate_lossless_masks(
    masks: tuple[str, ...], window_size: int, substitutions: int
) -> None:
    placements = [
        {start + offset for offset in offsets}
        for offsets in map(_mask_offsets, masks)
        for start in range(window_size - offsets[-1])
    ]
    for mismatches in combinations(range(window_size), substitutions):
        if not any(placement.isdisjoint(mismatches) for placement in placements):
            raise ValueError(
                f"The masks would miss an overlap of {window_size} words with substitutions at {mismatches}"
            )


def find_overlaps(
    df: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlap between a document and an item of ``benchmark`` (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id``, the document's ``first_word`` and exclusive ``end_word``, and the number
    of ``matched_words`` in that span. The benchmark can be any size: only a 4 MB Bloom filter is broadcast, to drop
    non-matching seeds before the join. Items are deduplicated, and items with a null id are still checked.
    Logs a warning with the number of :func:`unchecked_items`, if any.
    """
    item_texts = (
        benchmark.select("item_id", F.col("text").cast("string"))
        .dropna(subset="text")
        .distinct()
    )
    item_texts = materialize(
        item_texts.withColumn("item", F.xxhash64("item_id", "text")), "benchmark"
    )
    items = map_blocks(
        item_texts,
        lambda block: _extract_seeds(block, "item", rule),
        f"item long, {_SEEDS_SCHEMA}",
    )
    items = materialize(items, "items")
    if unchecked_count := unchecked_items(item_texts, rule).count():
        logger.warning(
            "%d benchmark items have too few words to be checked; see unchecked_items",
            unchecked_count,
        )
    has_short_items = not items.filter(F.size("words") < rule.window).isEmpty()
    item_seeds = items.select(
        "item", F.size("words").alias("length"), F.inline("seeds")
    )
    item_seeds = item_seeds.withColumnRenamed("place", "item_place")
    bloom_filter = df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )

    def extract_candidates(block: pa.RecordBatch) -> dict:
        return _extract_seeds(
            block, "doc_id", rule, bloom_filter.value, has_short_items
        )

    candidates = materialize(
        map_blocks(documents(df), extract_candidates, f"doc_id long, {_SEEDS_SCHEMA}"),
        "suspects",
    )
    doc_seeds = candidates.select("doc_id", F.inline("seeds"))
    seed_matches = salted_join(
        doc_seeds, item_seeds, ["seed"], right_hot=detect_hot_keys(item_seeds, ["seed"])
    )
    alignments = seed_matches.select(
        "doc_id",
        "item",
        "length",
        (F.col("place") - F.col("item_place")).alias("shift"),
    )
    alignments = materialize(alignments.distinct(), "alignments")

    start = F.greatest("shift", F.lit(0))
    shift = F.col("shift")
    doc_spans = alignments.join(candidates.drop("seeds"), "doc_id").select(
        "doc_id",
        "item",
        "shift",
        F.slice("words", start + 1, shift + F.col("length") - start).alias("ours"),
    )
    aligned = salted_join(
        doc_spans,
        items.drop("seeds"),
        ["item"],
        left_hot=detect_hot_keys(alignments, ["item"]),
    )
    item_words = F.slice("words", start - shift + 1, F.size("ours"))
    aligned = aligned.select(
        "doc_id",
        "item",
        start.alias("first"),
        F.size("words").alias("length"),
        "ours",
        item_words,
    )

    def verify_batches(batches):
        for batch in batches:
            for chunk in split_batch_by_size(
                batch, pc.list_value_length(batch["ours"]), _MAX_WORDS_PER_BATCH
            ):
                yield _verify_alignments(*chunk.columns, rule=rule)

    overlaps = materialize(
        aligned.mapInArrow(verify_batches, _OVERLAPS_SCHEMA), "overlaps"
    )
    with_item_ids = salted_join(
        overlaps, item_texts.select("item", "item_id"), ["item"]
    )
    return with_item_ids.select(
        "doc_id", "item_id", "first_word", "end_word", "matched_words"
    )


def flag_contaminated(
    df: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``n_overlaps`` and total ``matched_words`` for each document.

    Null or empty texts are never flagged, and an empty benchmark flags nothing. Rows with the same ``doc_id`` are
    treated as one document, rows with a null ``doc_id`` are dropped, and other columns are ignored.
    """
    aggregations = {"n_overlaps": F.count("*"), "matched_words": F.sum("matched_words")}
    overlaps_by_doc = find_overlaps(df, benchmark, rule).groupBy("doc_id")
    overlap_stats = overlaps_by_doc.agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    doc_ids = df.select(F.col("doc_id").cast("long")).dropna().distinct()
    doc_stats = doc_ids.join(overlap_stats, "doc_id", "left").fillna(
        0, list(aggregations)
    )
    return doc_stats.select(
        "doc_id", (F.col("n_overlaps") > 0).alias("contaminated"), *aggregations
    )


def unchecked_items(
    benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``item_id`` and ``n_words`` for items too short to check under ``rule``. Null text has zero words."""
    item_texts = benchmark.select(
        "item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )

    def count_words(block: pa.RecordBatch) -> dict:
        return {
            "item_id": block["item_id"],
            "n_words": _tokenize_words(block["text"]).counts,
        }

    word_counts = map_blocks(
        item_texts,
        count_words,
        f"item_id {item_texts.schema['item_id'].dataType.simpleString()}, n_words long",
    )
    return word_counts.filter(
        F.col("n_words") < min(rule.min_exact_words, rule.min_item_words)
    )


def _tokenize_words(texts: pa.Array) -> Words:
    lowercased = pc.utf8_lower(texts)
    data, offsets = flatten_utf8(lowercased)
    if (
        has_long_utf8 := np.diff(
            np.flatnonzero(
                byte_membership_mask(data, _LONG_UTF8_LEAD_BYTES)
            ).searchsorted(offsets)
        )
        > 0
    ).any():
        spaced = pc.replace_substring_regex(
            lowercased.filter(has_long_utf8),
            f"({_UNSPACED_SCRIPT_PATTERN})|{_FULLWIDTH_PUNCTUATION_PATTERN}",
            r" \1 ",
        )
        lowercased = pc.replace_with_mask(lowercased, has_long_utf8, spaced)
    return Words(lowercased, WHITESPACE + PUNCTUATION)


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a fixed-size blocked Bloom filter in which each seed sets a few bits of a single 64-bit cell."""

    def compute_cell_bits(batch: pa.RecordBatch) -> pa.RecordBatch:
        seeds = unsigned(batch["seed"])
        return pa.record_batch(
            {
                "cell": _bloom_cell_indices(seeds),
                "bits": to_signed(_bloom_bit_masks(seeds)),
            }
        )

    cell_bits = item_seeds.select("seed").mapInArrow(
        lambda batches: map(compute_cell_bits, batches), "cell long, bits long"
    )
    merged_cells = cell_bits.groupBy("cell").agg(F.bit_or("bits")).toArrow()
    bloom_filter = np.zeros(_SIEVE_CELLS, np.uint64)
    bloom_filter[np.asarray(merged_cells[0])] = unsigned(merged_cells[1])
    return bloom_filter


def _bloom_cell_indices(seeds: np.ndarray) -> np.ndarray:
    return to_signed(seeds) & (_SIEVE_CELLS - 1)


def _bloom_bit_masks(seeds: np.ndarray) -> np.ndarray:
    bit_positions = mix64(seeds).view(np.uint8).reshape(-1, 8)[:, :_SIEVE_PROBES] % 64
    return np.bitwise_or.reduce(np.uint64(1) << bit_positions.astype(np.uint64), axis=1)


def _extract_seeds(
    block: pa.RecordBatch,
    id_column: str,
    rule: OverlapRule,
    bloom_filter: np.ndarray | None = None,
    has_short_items: bool = True,
) -> dict:
    """Return each text's word hashes and the seeds that pass ``bloom_filter``, dropping texts with no seeds.

    Without a Bloom filter, the texts are treated as benchmark items and each uses the masks for its length.
    Documents need the short masks only if the benchmark has short items (``has_short_items``).
    """
    words = _tokenize_words(block["text"])
    word_hashes, seeds_by_mask = words.hashes(), []
    for mask_index, (mask, lengths) in enumerate(
        rule.masks_by_length()[: None if has_short_items else len(rule.masks)]
    ):
        seeds = hash_windows(
            word_hashes, mask_offsets := _mask_offsets(mask)
        ) + np.uint64(mask_index)
        if bloom_filter is None:
            in_length_range = (words.counts >= lengths.start) & (
                words.counts < lengths.stop
            )
            starts = np.flatnonzero(in_length_range[words.owners[: len(seeds)]])
        else:
            starts = np.flatnonzero(cells := bloom_filter[_bloom_cell_indices(seeds)])
            starts = starts[_bloom_bit_masks(seeds[starts]) & ~cells[starts] == 0]
        starts = starts[words.owners[starts] == words.owners[starts + mask_offsets[-1]]]
        seeds_by_mask.append((starts, to_signed(seeds[starts])))

    starts, seeds = map(np.concatenate, zip(*seeds_by_mask))
    sort_order = np.argsort(starts)
    positions = starts - words.bounds[words.owners[starts]]
    seed_offsets = np.searchsorted(starts[sort_order], words.bounds)
    seed_lists = to_list_array(
        pa.StructArray.from_arrays(
            [seeds[sort_order], positions[sort_order]], ["seed", "place"]
        ),
        seed_offsets,
    )
    columns = {
        id_column: block[id_column],
        "words": to_list_array(to_signed(word_hashes), words.bounds),
        "seeds": seed_lists,
    }
    return {
        name: column.filter(np.diff(seed_offsets) > 0)
        for name, column in columns.items()
    }


def _verify_alignments(
    doc_ids: pa.Array,
    item_keys: pa.Array,
    span_starts: pa.Array,
    item_lengths: pa.Array,
    doc_words: pa.ListArray,
    item_words: pa.ListArray,
    rule: OverlapRule,
) -> pa.RecordBatch:
    """Keep alignments that have a window within the mismatch limit, and count the matching words in those windows."""
    offsets = lengths_to_offsets(np.asarray(pc.list_value_length(doc_words)))
    is_match = np.asarray(doc_words.flatten()) == np.asarray(item_words.flatten())
    alignment_ids = segment_ids(offsets)
    window_sizes = np.minimum(np.asarray(item_lengths), rule.window)[alignment_ids]
    starts = np.flatnonzero(
        np.arange(len(is_match)) + window_sizes <= offsets[alignment_ids + 1]
    )
    ends = starts + window_sizes[starts]
    cumulative_mismatches = lengths_to_offsets(~is_match)
    max_mismatches = np.where(
        ends - starts == rule.window, rule.substitutions, rule.short_substitutions
    )
    max_mismatches[
        np.asarray(item_lengths)[alignment_ids[starts]] < rule.min_item_words
    ] = 0
    within_limit = (
        cumulative_mismatches[ends] - cumulative_mismatches[starts] <= max_mismatches
    )

    match_indices = np.flatnonzero(
        is_match
        & range_coverage_mask(starts[within_limit], ends[within_limit], len(is_match))
    )
    runs = run_offsets(alignment_ids[match_indices])
    row_indices = alignment_ids[match_indices[runs[:-1]]]
    position_shifts = np.asarray(span_starts)[row_indices] - offsets[row_indices]
    overlaps = {
        "doc_id": doc_ids.take(row_indices),
        "item": item_keys.take(row_indices),
        "first_word": position_shifts + match_indices[runs[:-1]],
        "end_word": position_shifts + match_indices[runs[1:] - 1] + 1,
        "matched_words": np.diff(runs),
    }
    return pa.record_batch(overlaps)
