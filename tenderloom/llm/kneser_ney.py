"""Per-language interpolated modified Kneser-Ney models (Chen and Goodman, 1998), trained with Spark.

Each word is a token identified by its 64-bit hash, so the vocabulary is unbounded. Alternatively, the vocabulary can
be restricted to a list of frequent words. Out-of-vocabulary words are then replaced by their word shape (the character
classes they contain), so the model scores the structure of a text rather than its topic.

The model is stored in additive form. A token's log probability is the sum of the log back-off weights of its known
contexts and the log gains of its known n-grams relative to backing off. A text's score is therefore the sum of the
entries for all its n-grams, each of which is looked up independently by hash.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.llm.corpus import map_blocks
from tenderloom.llm.hashing import (
    SortedHashIndex,
    combine,
    segment_ids,
    positions_in_segment,
    run_offsets,
    to_signed,
    unsigned,
)
from tenderloom.llm.lookup import HEAD_ENTRIES, BlockFeatures, lookup_and_sum
from tenderloom.llm.words import WHITESPACE, Words
from tenderloom.operators.joins import union_by_name
from tenderloom.operators.skew import detect_hot_keys, salted_join
from tenderloom.session import observe_totals
from tenderloom.storage import (
    eager_shuffle_cleanup,
    materialize,
    new_scratch_path,
    scratch_scope,
    store,
)

MAX_LANGUAGES = 1_000
"""Limits the size of the broadcast per-language totals and discounts."""

# Character classes that define a word's shape. All other visible ASCII characters form one additional class.
_CHAR_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(128, 256)),
    b".",
    b",",
    b"!?",
)
_CHAR_CLASS_BITS = {
    byte: 1 << class_index
    for class_index, members in enumerate(_CHAR_CLASSES)
    for byte in members
}
_SHAPE_TABLE = bytes(
    0 if byte in WHITESPACE else _CHAR_CLASS_BITS.get(byte, 128) for byte in range(256)
)

# Reserved token ids (not hashes). An n-gram has one column per token, in reverse order.
_NO_TOKEN = 0
_START = 1
_END = 2
_FIRST_SHAPE = 3
_FIRST_WORD = 259

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model: the stored lookup ``entries`` for all languages and the per-language n-gram ``counts``."""

    order: int
    frequent_words: Broadcast | None
    pooled: bool
    entries: DataFrame
    counts: DataFrame


def train_kneser_ney(
    docs: DataFrame,
    order: int = 3,
    frequent_words: Broadcast | None = None,
    *,
    pooled: bool = False,
) -> KneserNeyModel:
    """Count the n-grams in ``docs`` (``text``, ``lang``) and estimate one model per language.

    A null ``lang`` is treated as a separate language. If ``pooled``, a single shared model is estimated from the
    counts of all languages.
    """
    if order < 1:
        raise ValueError("A model needs an order of at least 1")
    spark = docs.sparkSession
    ngram_cols = _ngram_columns(order)

    def count_ngrams(block: pa.RecordBatch) -> dict:
        columns, _ = _extract_ngrams(
            Words(block["text"]), unsigned(block["language"]), order, frequent_words
        )
        sort_order = np.argsort(keys := reduce(combine, columns))
        runs = run_offsets(keys[sort_order])
        return {
            name: to_signed(values[sort_order[runs[:-1]]])
            for name, values in zip(ngram_cols, columns)
        } | {"uses": np.diff(runs)}

    schema = ", ".join(f"{name} long" for name in [*ngram_cols, "uses"])
    partial_counts = map_blocks(
        _with_language_key(docs).select("text", "language"), count_ngrams, schema
    )
    counts_path, entries_path = (
        new_scratch_path(spark, name) for name in ("counts", "entries")
    )
    with scratch_scope(spark), eager_shuffle_cleanup(spark):
        total_uses = F.sum("uses").alias("uses")
        highest_order_counts = counts = store(
            partial_counts.groupBy(*ngram_cols).agg(total_uses), counts_path
        )
        if pooled:
            highest_order_counts = materialize(
                _with_language_key(counts, pooled).groupBy(*ngram_cols).agg(total_uses),
                "ngrams",
            )
        counts_by_order = {
            order: highest_order_counts.withColumn("count", F.col("uses"))
        }
        for length in range(order - 1, 0, -1):
            # Lower orders use continuation counts: the number of distinct tokens that precede the n-gram.
            by_suffix = counts_by_order[length + 1].groupBy(*_ngram_columns(length))
            counts_by_order[length] = materialize(
                by_suffix.agg(total_uses, F.count("*").alias("count")), "ngrams"
            )

        terms = _compute_log_terms(counts_by_order).fillna(_NO_TOKEN, ngram_cols)
        summed_terms = terms.groupBy(*ngram_cols).agg(
            F.sum("value").alias("value"), F.max("uses").alias("uses")
        )
        entries = summed_terms.mapInArrow(
            lambda batches: map(_hash_ngram_keys, batches),
            "key long, value double, uses long",
        )
        return KneserNeyModel(
            order, frequent_words, pooled, store(entries, entries_path), counts
        )


def list_frequent_words(
    model: KneserNeyModel, min_share: float, min_count: int
) -> Broadcast:
    """Broadcast the sorted hashes of the frequent words in a full-vocabulary model.

    A word is frequent if it makes up at least ``min_share`` of its language and occurs at least ``min_count`` times.
    """
    word_counts = model.counts.filter(F.col("token_0") != _END)
    language_totals = F.broadcast(
        _aggregate_by_language(word_counts, F.sum("uses").alias("words"))
    )
    word_counts = (
        word_counts.groupBy(*_ngram_columns(1)).agg(F.sum("uses").alias("uses"))
        if model.order > 1
        else word_counts
    )
    is_frequent = F.col("uses") >= F.greatest(
        F.col("words") * min_share, F.lit(min_count)
    )
    frequent_words = (
        word_counts.join(language_totals, "language")
        .filter(is_frequent)
        .select(*_ngram_columns(1))
        .limit(HEAD_ENTRIES + 1)
        .toArrow()
    )
    if len(frequent_words) > HEAD_ENTRIES:
        raise ValueError(
            f"More than {HEAD_ENTRIES} words are frequent; a model of all words needs no list"
        )
    return word_counts.sparkSession.sparkContext.broadcast(
        np.sort(combine(*map(unsigned, frequent_words.columns)))
    )


def log_probabilities(
    docs: DataFrame,
    model: KneserNeyModel,
    metrics_fn: Callable[[pa.Array, Words], dict] | None = None,
    metrics_schema: str | None = None,
    head_entries: int = HEAD_ENTRIES,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens`` (including the end token) and ``log_probability`` per document.

    ``log_probability`` is a natural logarithm, and is null for languages missing from the model. If given,
    ``metrics_fn`` computes the extra columns declared in ``metrics_schema`` in the same pass.
    """
    order = model.order
    frequent_words = model.frequent_words

    def extract_features(block: pa.RecordBatch) -> BlockFeatures:
        words = Words(block["text"])
        language_keys = unsigned(block["language"])
        ngrams, doc_indices = _extract_ngrams(
            words, language_keys, order, frequent_words
        )
        _, *start_context_keys = accumulate(
            [language_keys, *[np.full(len(block), _START)] * (order - 1)], combine
        )
        key_doc_indices = [doc_indices] * (order + 1) + [np.arange(len(block))] * len(
            start_context_keys
        )
        metrics = metrics_fn(block["text"], words) if metrics_fn else {}
        columns = {"lang": block["lang"], "n_tokens": words.counts + 1, **metrics}
        return BlockFeatures(
            np.concatenate([*accumulate(ngrams, combine), *start_context_keys]),
            np.concatenate(key_doc_indices),
            columns,
        )

    schema = ", ".join(filter(None, ["lang string, n_tokens long", metrics_schema]))
    sums = lookup_and_sum(
        _with_language_key(docs, model.pooled),
        model.entries,
        extract_features,
        schema,
        head_entries,
    )
    return sums.withColumn(
        "log_probability", F.when(F.col("found") > 0, F.col("total"))
    ).drop("total", "found")


def _with_language_key(rows: DataFrame, pooled: bool = False) -> DataFrame:
    return rows.withColumn(
        "language", F.lit(0).cast("long") if pooled else F.xxhash64("lang")
    )


def _aggregate_by_language(ngrams: DataFrame, *aggregations: Column) -> DataFrame:
    """Materialize one aggregated row per language, and check that the result is small enough to broadcast."""
    observed_df, get_metrics = observe_totals(
        ngrams.groupBy("language").agg(*aggregations), languages=F.count("*")
    )
    aggregated = materialize(observed_df, "languages")
    if (language_count := get_metrics()["languages"]) > MAX_LANGUAGES:
        raise ValueError(
            f"The lang column has {language_count} different values; at most {MAX_LANGUAGES} are supported"
        )
    return aggregated


def _ngram_columns(length: int) -> list[str]:
    return ["language", *[f"token_{distance}" for distance in range(length)]]


def _extract_ngrams(
    words: Words,
    language_keys: np.ndarray,
    order: int,
    frequent_words: Broadcast | None,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the columns of the n-gram ending at each predicted token, and the index of that token's document."""
    tokens = words.hashes()
    if frequent_words is not None:
        vocab_indices = SortedHashIndex(frequent_words.value).find(
            combine(language_keys[words.owners], tokens)
        )
        shapes = np.bitwise_or.reduceat(
            np.frombuffer(words.data.translate(_SHAPE_TABLE), np.uint8), words.starts
        )
        tokens = np.where(
            vocab_indices < len(frequent_words.value),
            vocab_indices + _FIRST_WORD,
            shapes.astype(np.int64) + _FIRST_SHAPE,
        )
    tokens = np.insert(tokens.view(np.uint64), words.bounds[1:], _END)
    offsets = words.bounds + np.arange(len(words.bounds))
    doc_indices = segment_ids(offsets)
    positions = positions_in_segment(offsets)
    context_tokens = [
        np.where(positions >= distance, np.roll(tokens, distance), _START)
        for distance in range(1, order)
    ]
    return [language_keys[doc_indices], tokens, *context_tokens], doc_indices


def _compute_log_terms(counts_by_order: dict[int, DataFrame]) -> DataFrame:
    """Compute the log gain of every n-gram and the log back-off weight of every context, for each order."""
    # Unigrams back off to a uniform distribution over the known tokens plus one unknown token.
    lower_order = _aggregate_by_language(
        counts_by_order[1],
        (1 / (F.count("*") + 1)).alias("lower"),
        F.sum("uses").alias("uses"),
    )
    terms = [lower_order.select("language", F.log("lower").alias("value"), "uses")]
    count = F.col("count")
    for length, ngram_counts in sorted(counts_by_order.items()):
        ngram_cols = _ngram_columns(length)
        lower_order_cols = _ngram_columns(length - 1)
        context_cols = ["language", *ngram_cols[2:]]
        discount = F.get("discounts", F.least(count, F.lit(3)).cast("int") - 1)
        ngrams = ngram_counts.join(
            F.broadcast(_estimate_discounts(ngram_counts)), "language"
        ).select(*ngram_counts.columns, discount.alias("discount"))
        aggregations = {
            "total": F.sum(count),
            "weight": F.sum("discount") / F.sum(count),
            "seen": F.sum("uses"),
        }
        contexts = materialize(
            ngrams.groupBy(*context_cols).agg(
                *[expr.alias(name) for name, expr in aggregations.items()]
            ),
            "contexts",
        )
        ngrams = _join_ngrams(
            _join_ngrams(ngrams, contexts, context_cols, ngram_counts),
            lower_order.drop("uses"),
            lower_order_cols,
            ngram_counts,
        )

        discounted_prob = (count - F.col("discount")) / F.col("total")
        backoff_prob = F.col("weight") * F.col("lower")
        estimates = F.log1p(discounted_prob / backoff_prob).alias("value"), (
            discounted_prob + backoff_prob
        ).alias("lower")
        ngrams = materialize(
            ngrams.select(*ngram_cols, "uses", *estimates), "estimates"
        )
        terms.append(ngrams.drop("lower"))
        terms.append(
            contexts.select(*context_cols, "seen", F.log("weight")).toDF(
                *lower_order_cols, "uses", "value"
            )
        )
        lower_order = ngrams.drop("value")
    return union_by_name(terms)


def _join_ngrams(
    rows: DataFrame, other: DataFrame, join_keys: Sequence[str], ngram_counts: DataFrame
) -> DataFrame:
    """Join n-gram ``rows`` to ``other``, salting the hot keys in ``ngram_counts`` to handle skew from common words."""
    if join_keys == ["language"]:
        return rows.join(F.broadcast(other), join_keys)
    return salted_join(
        rows, other, join_keys, left_hot=detect_hot_keys(ngram_counts, join_keys)
    )


def _estimate_discounts(ngrams: DataFrame) -> DataFrame:
    """Estimate the three discounts for each language from the number of n-grams with counts 1 to 4."""
    count_of_counts = {
        count: F.count_if(F.col("count") == count) for count in (1, 2, 3, 4)
    }
    base_discount = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )

    def estimate_discount(count: int, fallback: float) -> Column:
        estimate = count - (count + 1) * base_discount * F.try_divide(
            count_of_counts[count + 1], count_of_counts[count]
        )
        return F.when((estimate > 0) & (estimate < count), estimate).otherwise(fallback)

    discounts = F.array(
        *[
            estimate_discount(count, fallback)
            for count, fallback in enumerate(_FALLBACK_DISCOUNTS, start=1)
        ]
    )
    return ngrams.groupBy("language").agg(discounts.alias("discounts"))


def _hash_ngram_keys(rows: pa.RecordBatch) -> pa.RecordBatch:
    keys, *tokens = map(unsigned, rows.columns[:-2])
    for token in tokens:
        keys = np.where(token == _NO_TOKEN, keys, combine(keys, token))
    return pa.record_batch(
        {"key": to_signed(keys), "value": rows["value"], "uses": rows["uses"]}
    )
