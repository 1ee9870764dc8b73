"""Quality filtering of documents by length, repetition and per-language perplexity."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.llm.corpus import block_sized_batches, documents
from tenderloom.llm.hashing import (
    SortedHashIndex,
    range_coverage_mask,
    mix64,
    run_offsets,
    segment_sums,
)
from tenderloom.llm.kneser_ney import (
    KneserNeyModel,
    list_frequent_words,
    log_probabilities,
    train_kneser_ney,
)
from tenderloom.llm.words import Words, hash_windows, byte_membership_mask
from tenderloom.storage import materialize

SYMBOLS = b"#*$%&|<>"

_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEDIAN_DIGITS = 3


@dataclass(frozen=True)
class PerplexityBand:
    """The accepted perplexity range, given as exponents of the median perplexity for the document's language.

    Perplexity is noisier for short documents, so the range is widened by ``slack / sqrt(tokens)`` on each exponent.
    """

    lower_power: float
    upper_power: float
    slack: float


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` percent of them in n-grams of
    ``repeat_window`` words that repeat within it. Its perplexity must also be within the band for each of the two
    :class:`QualityModels`. Lists and templates fall below the bands; noise and garbled text fall above them.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    fabric_band: PerplexityBand = PerplexityBand(0.75, 1.25, 1.5)
    word_band: PerplexityBand = PerplexityBand(0.6, 1.1, 0.75)


@dataclass(frozen=True)
class QualityModels:
    """A full-vocabulary model (``words``) and a structure model (``fabric``) that maps rare words to word shapes."""

    words: KneserNeyModel
    fabric: KneserNeyModel


def train_quality_models(
    docs: DataFrame,
    word_order: int = 1,
    fabric_order: int = 3,
    min_share: float = 0.0005,
    min_count: int = 5,
) -> QualityModels:
    """Train the word and structure models on all of ``docs`` (``text``, ``lang``).

    The word model is pooled across languages so that a passage in a second language is not treated as garbled.

    Use a higher ``word_order`` only with a reference corpus, not with the corpus being filtered. Most longer n-grams
    occur in a single document, so the model would memorize garbled documents and score them as well as any other.
    """
    with block_sized_batches(docs.sparkSession):
        word_model = train_kneser_ney(docs, word_order, pooled=True)
        structure_model = train_kneser_ney(
            docs, fabric_order, list_frequent_words(word_model, min_share, min_count)
        )
    return QualityModels(word_model, structure_model)


def evaluate_quality(
    df: DataFrame,
    rules: QualityRules = QualityRules(),
    models: QualityModels | None = None,
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for each document in ``df`` (``doc_id``, ``text``, ``lang``).

    Returns ``doc_id``; ``n_words``; ``word_chars`` (code points in words); ``n_symbols``; ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line); ``n_repeat_words``; ``base_failed`` (fails the length or repetition rule);
    ``kept``; ``lang``; and the structure model's ``perplexity`` and ``word_perplexity``, each followed by its bounds.

    If ``models`` is omitted, they are trained on all of ``df``. Medians are computed over all documents that pass the
    base rules. Languages missing from the models have no bands, so only the base rules apply. A null ``lang`` is
    treated as a separate language, and null or empty text fails the length rule. Rows are deduplicated by
    ``doc_id``, rows with a null ``doc_id`` are dropped, and other columns are ignored.
    """
    docs = documents(df, "lang")
    metrics_fn = partial(_compute_text_metrics, window=rules.repeat_window)
    metrics_schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    models = models or train_quality_models(docs)
    entropy = -F.col("log_probability") / F.col("n_tokens")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    derived_cols = {
        "base_failed": (F.col("n_words") < rules.min_words) | too_repetitive,
        "entropy": entropy,
    }
    derived_cols["word_entropy"] = F.when(entropy.isNotNull(), F.col("word_entropy"))
    with block_sized_batches(docs.sparkSession):
        word_scores = log_probabilities(docs, models.words).select(
            "doc_id", entropy.alias("word_entropy")
        )
        scored = log_probabilities(
            docs, models.fabric, metrics_fn, metrics_schema
        ).join(word_scores, "doc_id")
        scored = materialize(scored.withColumns(derived_cols), "scores")

    result = scored
    is_kept = ~F.col("base_failed")
    perplexity_cols = []
    for prefix, band in {"": rules.fabric_band, "word_": rules.word_band}.items():
        entropy_col, median_col, slack = (
            f"{prefix}entropy",
            f"{prefix}median",
            band.slack / F.sqrt("n_tokens"),
        )
        medians = _median_by_language(
            scored.filter(~F.col("base_failed") & F.isnotnull(entropy_col)), entropy_col
        ).toDF("spoken", median_col)
        result = result.join(
            F.broadcast(medians), F.col("lang").eqNullSafe(F.col("spoken")), "left"
        ).drop("spoken")
        bounds = F.col(median_col) * (band.lower_power - slack), F.col(median_col) * (
            band.upper_power + slack
        )
        is_kept &= F.coalesce(F.col(entropy_col).between(*bounds), F.lit(True))
        names = [
            f"{bound_prefix}{prefix}perplexity" for bound_prefix in ("", "min_", "max_")
        ]
        perplexity_cols += [
            F.exp(value).alias(name)
            for value, name in zip([entropy_col, *bounds], names)
        ]
    return result.select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        is_kept.alias("kept"),
        "lang",
        *perplexity_cols,
    )


def _median_by_language(scored: DataFrame, value_col: str) -> DataFrame:
    """Compute the median of ``value_col`` per language from a histogram of its rounded values."""
    histogram = scored.groupBy(
        F.col("lang").alias("spoken"), F.round(value_col, _MEDIAN_DIGITS).alias("bin")
    ).count()
    lang_window = Window.partitionBy("spoken")
    reaches_median = 2 * F.sum("count").over(lang_window.orderBy("bin")) >= F.sum(
        "count"
    ).over(lang_window)
    upper_half = histogram.withColumn("past_half", reaches_median).filter("past_half")
    return upper_half.groupBy("spoken").agg(F.min("bin").alias("median"))


def _compute_text_metrics(texts: pa.Array, words: Words, window: int) -> dict:
    def count_matching_bytes(byte_set: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(byte_membership_mask(words.data, byte_set)),
                words.text_bounds,
            )
        )

    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.ends - words.starts, words.bounds)
        - count_matching_bytes(_UTF8_CONTINUATION_BYTES),
        "n_symbols": count_matching_bytes(SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words, window),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_doc = pc.split_pattern(texts, "\n")
    lines = lines_per_doc.flatten()
    is_non_blank = np.asarray(pc.binary_length(pc.ascii_trim_whitespace(lines))) > 0
    doc_indices = np.repeat(
        np.arange(len(texts)), np.asarray(pc.list_value_length(lines_per_doc))
    )
    sorted_keys = np.sort(
        (doc_indices * len(lines) + np.asarray(lines.dictionary_encode().indices))[
            is_non_blank
        ]
    )
    return np.bincount(
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] // len(lines),
        minlength=len(texts),
    )


def _count_repeated_words(words: Words, window: int) -> np.ndarray:
    starts = words.window_starts(window)
    doc_salts = mix64(np.arange(len(words.counts)))[words.owners[starts]]
    sorted_keys = np.sort(
        keys := hash_windows(words.hashes(), range(window))[starts] + doc_salts
    )
    duplicates = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    repeated_keys = duplicates[run_offsets(duplicates)[:-1]]
    repeated_starts = starts[
        SortedHashIndex(repeated_keys).find(keys) < len(repeated_keys)
    ]
    return segment_sums(
        range_coverage_mask(repeated_starts, repeated_starts + window, len(words)),
        words.bounds,
    )
