"""Score toxicity by compression distance.

Two Zstandard dictionaries are trained, one on toxic and one on non-toxic text, and every window of a document is
compressed with both. A window is *suspect* if the toxic dictionary saves at least a calibrated number of extra bytes.
Logistic regression then maps the count and fraction of suspect windows to a probability.

Toxic text differs from non-toxic text in only a few words, so two techniques keep noise from masking that signal.
First, texts are encoded as fixed-width hash codes of their stems and words, so substrings of harmless words cannot
match. Second, the dictionaries are trained contrastively: they differ only in codes that discriminate the classes.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.llm.corpus import documents, map_blocks, sample_by_id
from tenderloom.llm.hashing import (
    lengths_to_offsets,
    to_list_array,
    mix64,
    segment_ids,
    positions_in_segment,
    run_offsets,
    segment_sums,
    to_signed,
    unsigned,
)
from tenderloom.llm.words import PUNCTUATION, WHITESPACE, Words, hash_ranges
from tenderloom.storage import materialize

_STEM_BYTES, _BYTES_PER_WORD = 6, 16
_NUM_FOLDS = 3
_CANDIDATE_MARGINS = np.arange(2, 14)
# Zstandard stores a block uncompressed unless it shrinks enough, and never starts a match in a block's last bytes.
_PADDING = bytes(32)
_RIDGE, _NEWTON_STEPS = 0.1, 30


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Training uses at most ``max_examples`` labelled documents. Each dictionary holds up to ``dictionary_codes`` codes
    that are at least ``min_ratio`` times as frequent in its class and have a G statistic of at least
    ``min_evidence``. They are preceded by up to ``dictionary_codes`` of the most frequent class-neutral codes.
    """

    max_examples: int = 20_000
    window_words: int = 16
    dictionary_codes: int = 2_048
    min_ratio: float = 6.0
    min_evidence: float = 14.0


class CompressionDictionaries(NamedTuple):
    """The raw contents of the non-toxic and toxic dictionaries."""

    ordinary: bytes
    toxic: bytes


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, the suspect-window threshold ``margin`` in bytes, and logistic regression ``weights``."""

    dictionaries: CompressionDictionaries
    window_words: int
    margin: int
    weights: np.ndarray


def train_toxicity_model(
    df: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a classifier on the documents that appear in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The margin and weights are calibrated on out-of-fold compression savings. Null labels are ignored, and a
    document with conflicting labels is treated as toxic. If either class has no examples, the model gives every
    document the smoothed fraction of toxic examples.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    sampled_labels = sample_by_id(
        labels_by_doc.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic")),
        config.max_examples,
    )
    examples = (
        documents(df)
        .join(sampled_labels, "doc_id")
        .withColumn("fold", F.pmod(F.hash("doc_id"), F.lit(_NUM_FOLDS)))
    )

    doc_freqs = map_blocks(
        examples,
        _count_code_document_frequencies,
        "code long, cell int, documents long",
    ).groupBy("code")
    cell_sums = [
        F.sum(F.when(F.col("cell") == cell, F.col("documents")).otherwise(0))
        for cell in range(2 * _NUM_FOLDS)
    ]
    doc_freqs = materialize(
        doc_freqs.agg(*[expr.alias(f"cell_{n}") for n, expr in enumerate(cell_sums)]),
        "code_spread",
    )
    cell_totals = [
        total or 0
        for total in doc_freqs.agg(
            *[F.sum(f"cell_{n}") for n in range(len(cell_sums))]
        ).first()
    ]
    folds = set(range(_NUM_FOLDS))
    oof_dictionaries = [
        _train_dictionaries(doc_freqs, cell_totals, folds - {fold}, config)
        for fold in sorted(folds)
    ]

    def evaluate_margins(block: pa.RecordBatch) -> dict:
        suspect_counts = np.zeros((len(block), len(_CANDIDATE_MARGINS)), np.int64)
        window_counts = np.zeros(len(block), np.int64)
        for fold, dictionaries in enumerate(oof_dictionaries):
            in_fold = np.asarray(block["fold"]) == fold
            savings, offsets = compute_compression_savings(
                block["text"].filter(in_fold), dictionaries, config.window_words
            )
            suspect_counts[in_fold] = np.column_stack(
                [
                    segment_sums(savings >= margin, offsets)
                    for margin in _CANDIDATE_MARGINS
                ]
            )
            window_counts[in_fold] = np.diff(offsets)
        suspect_counts = to_list_array(
            suspect_counts.ravel(), np.arange(len(block) + 1) * len(_CANDIDATE_MARGINS)
        )
        return {
            "doc_id": block["doc_id"],
            "toxic": block["toxic"],
            "windows": window_counts,
            "suspects": suspect_counts,
        }

    cv_results = map_blocks(
        examples,
        evaluate_margins,
        "doc_id long, toxic boolean, windows long, suspects array<long>",
    )
    margin, weights = _calibrate(cv_results.toArrow().sort_by("doc_id"))
    return ToxicityModel(
        _train_dictionaries(doc_freqs, cell_totals, folds, config),
        config.window_words,
        margin,
        weights,
    )


def score_toxicity(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``n_windows`` and ``n_suspect`` for each document.

    The score is between 0 and 1 and depends only on the document's text. A null or empty text has no windows and
    scores the same as any text with no suspect windows. Rows are deduplicated by ``doc_id``, rows with a null
    ``doc_id`` are dropped, and other columns are ignored.
    """

    def score_block(block: pa.RecordBatch) -> dict:
        savings, offsets = compute_compression_savings(
            block["text"], model.dictionaries, model.window_words
        )
        suspect_counts = segment_sums(savings >= model.margin, offsets)
        window_counts = np.diff(offsets)
        scores = _sigmoid(
            _build_features(suspect_counts, window_counts) @ model.weights
        )
        return {
            "doc_id": block["doc_id"],
            "score": scores,
            "n_windows": window_counts,
            "n_suspect": suspect_counts,
        }

    return map_blocks(
        documents(df),
        score_block,
        "doc_id long, score double, n_windows long, n_suspect long",
    )


def compute_compression_savings(
    texts: pa.Array, dictionaries: CompressionDictionaries, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the extra bytes that the toxic dictionary saves on each window, and each text's window offsets."""
    words, codes = _encode_words(texts)
    offsets = lengths_to_offsets(-(-words.counts // window_words))
    text_indices = segment_ids(offsets)
    starts = words.bounds[text_indices] + positions_in_segment(offsets) * window_words
    ends = np.minimum(starts + window_words, words.bounds[text_indices + 1])
    code_bytes = codes.tobytes()
    byte_ranges = zip(
        (starts * _BYTES_PER_WORD).tolist(), (ends * _BYTES_PER_WORD).tolist()
    )
    windows = [code_bytes[start:end] + _PADDING for start, end in byte_ranges]
    non_toxic_sizes, toxic_sizes = (
        np.fromiter(
            map(len, map(_build_compressor(dictionary).compress, windows)), np.int64
        )
        for dictionary in dictionaries
    )
    return non_toxic_sizes - toxic_sizes, offsets


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # The greedy strategy follows hash chains, so it finds every dictionary code; faster strategies skip some.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=18,
        hash_log=17,
        chain_log=16,
        search_log=3,
        min_match=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        _PADDING + content, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _encode_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the lowercased words without punctuation, and one (stem code, word code) row per word."""
    words = Words(pc.utf8_lower(texts), WHITESPACE + PUNCTUATION)
    stem_hashes = hash_ranges(
        words.data, words.starts, np.minimum(words.ends, words.starts + _STEM_BYTES)
    )
    return words, np.column_stack([mix64(stem_hashes), words.hashes()])


def _count_code_document_frequencies(block: pa.RecordBatch) -> dict:
    """Compute each code's document frequency in the block, grouped by ``cell`` (``2 * fold + toxic``)."""
    words, codes = _encode_words(block["text"])
    codes, doc_indices = codes.ravel(), words.owners.repeat(codes.shape[1])
    unique_indices = np.unique(codes + mix64(doc_indices), return_index=True)[1]
    codes = codes[unique_indices]
    cells = (2 * np.asarray(block["fold"]) + np.asarray(block["toxic"]))[
        doc_indices[unique_indices]
    ]
    order = np.argsort(keys := codes + mix64(cells))
    offsets = run_offsets(keys[order])
    return {
        "code": to_signed(codes[order[offsets[:-1]]]),
        "cell": cells[order[offsets[:-1]]],
        "documents": np.diff(offsets),
    }


def _train_dictionaries(
    doc_freqs: DataFrame,
    cell_totals: list[int],
    folds: set[int],
    config: TrainingConfig,
) -> CompressionDictionaries:
    """Select each dictionary's codes from ``folds``. The most discriminative go last, where matches are cheapest."""
    counts = [
        sum(F.col(f"cell_{2 * fold + label}") for fold in folds) for label in (0, 1)
    ]
    totals = [sum(cell_totals[2 * fold + label] for fold in folds) for label in (0, 1)]
    if not all(totals):
        return CompressionDictionaries(b"", b"")

    def g_test_term(label: int) -> Column:
        expected = (counts[0] + counts[1]) * (totals[label] / sum(totals))
        return F.when(
            counts[label] > 0, 2 * counts[label] * F.log(counts[label] / expected)
        ).otherwise(0.0)

    def is_enriched(label: int) -> Column:
        meets_ratio = (
            counts[label] / totals[label]
            >= config.min_ratio * counts[1 - label] / totals[1 - label]
        )
        return meets_ratio & (g_statistic >= config.min_evidence)

    def select_top_codes(group: int, condition: Column, score: Column) -> DataFrame:
        candidates = doc_freqs.filter(condition).select(
            F.lit(group).alias("group"), score.cast("double").alias("merit"), "code"
        )
        return candidates.orderBy(F.desc("merit"), "code").limit(
            config.dictionary_codes
        )

    g_statistic = g_test_term(0) + g_test_term(1)
    neutral_group = 2
    neutral_codes = select_top_codes(
        neutral_group,
        ~is_enriched(0) & ~is_enriched(1) & (F.least(*counts) > 0),
        counts[0] + counts[1],
    )
    selected = (
        neutral_codes.union(select_top_codes(0, is_enriched(0), g_statistic))
        .union(select_top_codes(1, is_enriched(1), g_statistic))
        .toArrow()
    )
    selected = selected.sort_by(
        [("group", "descending"), ("merit", "ascending"), ("code", "ascending")]
    )
    codes = unsigned(selected["code"])
    groups = np.asarray(selected["group"])
    shared = codes[groups == neutral_group].tobytes()
    per_class = [codes[groups == label].tobytes() for label in (0, 1)]
    # Pad to equal length so that a shared code has the same match offset, and thus the same cost, in both.
    return CompressionDictionaries(
        *[
            shared
            + part.rjust(max(map(len, per_class)), b"\xff")
            + b"\xff" * _BYTES_PER_WORD
            for part in per_class
        ]
    )


def _build_features(
    suspect_counts: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(window_counts)),
            np.log1p(suspect_counts),
            np.sqrt(suspect_counts / np.maximum(window_counts, 1)),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _calibrate(cv_results: pa.Table) -> tuple[int, np.ndarray]:
    """Fit an L2-regularized logistic regression per margin; return the margin and weights with the lowest log loss."""
    is_toxic = np.asarray(cv_results["toxic"], bool)
    window_counts = np.asarray(cv_results["windows"])
    if is_toxic.all() or not is_toxic.any():
        return int(_CANDIDATE_MARGINS[0]), np.array(
            [math.log((is_toxic.sum() + 0.1) / ((~is_toxic).sum() + 0.9)), 0, 0]
        )
    fits = []
    for suspect_counts in (
        np.asarray(pc.list_flatten(cv_results["suspects"]))
        .reshape(-1, len(_CANDIDATE_MARGINS))
        .T
    ):
        features = _build_features(suspect_counts, window_counts)
        weights = np.zeros(3)
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(features @ weights)
            hessian = features.T * (probs * (1 - probs)) @ features + _RIDGE * np.eye(3)
            weights += np.linalg.solve(
                hessian, features.T @ (is_toxic - probs) - _RIDGE * weights
            )
        fits.append(
            (
                np.logaddexp(0, np.where(is_toxic, -1, 1) * (features @ weights)).sum(),
                weights,
            )
        )
    best_index = np.argmin([loss for loss, _ in fits])
    return int(_CANDIDATE_MARGINS[best_index]), fits[best_index][1]
