"""Score documents with a log-bilinear language model trained on the corpus itself.

A text is tokenized into words, with A-Z lowercased, followed by an end token. Tokens are identified by 64-bit hash.
The network predicts output *units*: each of the most frequent tokens has its own unit, and the remaining tokens are
bucketed into shared units by suffix. Within a unit, a token's probability is proportional to its add-one count, and
each suffix bucket reserves one unknown token. Probabilities therefore sum to one over the full vocabulary, which
remains a distributed table and can be of any size.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.llm.corpus import documents, map_blocks
from tenderloom.llm.hashing import (
    SortedHashIndex,
    lengths_to_offsets,
    to_list_array,
    segment_ids,
    positions_in_segment,
    run_offsets,
    to_signed,
    unsigned,
)
from tenderloom.llm.log_bilinear import ModelConfig, LogBilinearModel
from tenderloom.llm.lookup import HEAD_ENTRIES, BlockFeatures, lookup_and_sum
from tenderloom.llm.words import Words, hash_ranges
from tenderloom.session import get_shuffle_partitions
from tenderloom.storage import materialize, new_scratch_path

_END_TOKEN = 0
_SUFFIX_BYTES = 3
_UNITS_PER_SUFFIX = 4
_SMALLEST_BATCH = 1024
_LARGEST_BATCH = 8192
_STEPS_PER_GROWTH = 128


class _Tokens(NamedTuple):
    keys: np.ndarray
    endings: np.ndarray
    bounds: np.ndarray


def _tokenize(texts: pa.Array, config: ModelConfig) -> _Tokens:
    words = Words(pc.ascii_lower(texts))
    suffixes = hash_ranges(
        words.data, np.maximum(words.starts, words.ends - _SUFFIX_BYTES), words.ends
    )
    suffixes = (suffixes % np.uint64(config.units // _UNITS_PER_SUFFIX)).astype(
        np.int32
    )
    terminated = [
        np.insert(column, words.bounds[1:], _END_TOKEN)
        for column in (words.hashes(), suffixes)
    ]
    return _Tokens(*terminated, words.bounds + np.arange(len(words.bounds)))


@dataclass(frozen=True)
class UnitVocabulary:
    """Token-to-unit mapping: the sorted hashes of tokens with their own unit, and each unit's smoothed count."""

    shape: ModelConfig
    shortlist: np.ndarray
    masses: np.ndarray

    def of(self, tokens: _Tokens) -> np.ndarray:
        """Return the unit ID of each token."""
        indices = SortedHashIndex(self.shortlist).find(tokens.keys)
        return np.where(
            indices < len(self.shortlist),
            self.shape.units // _UNITS_PER_SUFFIX + indices,
            tokens.endings,
        )

    def contexts(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the context window preceding each unit, padded at the text boundaries given by ``offsets``."""
        positions = positions_in_segment(offsets)
        lags = range(1, self.shape.context + 1)
        lagged_units = [
            np.where(positions >= lag, np.roll(units, lag), self.shape.units)
            for lag in lags
        ]
        return np.column_stack(lagged_units)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its materialized ``vocabulary`` of ``types`` distinct tokens out of ``train_tokens``."""

    units: UnitVocabulary
    state: np.ndarray
    vocabulary: DataFrame
    train_tokens: int
    types: int


def train_language_model(
    df: DataFrame, config: ModelConfig = ModelConfig(), shard_tokens: int = 1 << 20
) -> LanguageModel:
    """Build the vocabulary of ``df`` and train the network for one epoch.

    Documents are hash-partitioned by ID into shards of about ``shard_tokens`` tokens, so the model does not depend on
    input partitioning. Each round trains one replica of the network per shard and averages the replicas. The number
    of shards per round starts at one and doubles, because replicas diverge less as training progresses. Empty input
    produces a model with an empty vocabulary.
    """
    docs = documents(df)

    def count_tokens(block: pa.RecordBatch) -> dict:
        tokens = _tokenize(block["text"], config)
        order = np.argsort(tokens.keys)
        runs = run_offsets(tokens.keys[order])
        first_idx = order[runs[:-1]]
        return {
            "key": to_signed(tokens.keys[first_idx]),
            "ending": tokens.endings[first_idx],
            "uses": np.diff(runs),
        }

    counts = map_blocks(docs, count_tokens, "key long, ending int, uses long").groupBy(
        "key"
    )
    vocabulary = materialize(
        counts.agg(F.min("ending").alias("ending"), F.sum("uses").alias("uses")),
        "vocabulary",
    )
    suffix_stats = (
        vocabulary.groupBy("ending").agg(F.sum("uses"), F.count("*")).collect()
    )
    suffixes, token_counts, type_counts = (
        np.array(suffix_stats, np.int64).reshape(-1, 3).T
    )

    num_buckets = config.units // _UNITS_PER_SUFFIX
    top_tokens = (
        vocabulary.orderBy(F.desc("uses"), "key")
        .limit(config.units - num_buckets)
        .toArrow()
    )
    order = np.argsort(unsigned(top_tokens["key"]))
    top_counts = np.asarray(top_tokens["uses"]) + 1
    unit_counts = np.zeros(config.units)
    unit_counts[:num_buckets] = 1 - np.bincount(
        np.asarray(top_tokens["ending"]), top_counts, num_buckets
    )
    unit_counts[suffixes] += token_counts + type_counts
    unit_counts[num_buckets : num_buckets + len(top_tokens)] = top_counts[order]
    unit_vocab = UnitVocabulary(config, unsigned(top_tokens["key"])[order], unit_counts)
    state = config.initial_state()

    num_shards = math.ceil(token_counts.sum() / shard_tokens)
    shards_df = _write_training_shards(docs, unit_vocab, num_shards)
    for round_idx in range(num_shards.bit_length()):
        num_partitions = min(1 << round_idx, get_shuffle_partitions(docs.sparkSession))
        round_df = shards_df.filter(F.col("round") == round_idx).repartitionById(
            num_partitions, "shard"
        )
        state = _train_and_average(
            round_df, unit_vocab, state, seen=((1 << round_idx) - 1) * shard_tokens
        )
    return LanguageModel(
        unit_vocab, state, vocabulary, int(token_counts.sum()), int(type_counts.sum())
    )


def _write_training_shards(
    docs: DataFrame, unit_vocab: UnitVocabulary, num_shards: int
) -> DataFrame:
    """Write each text's binary-encoded ``units`` and 1-based ``shard`` to Parquet, partitioned by ``round``."""

    def encode(block: pa.RecordBatch) -> dict:
        tokens = _tokenize(block["text"], unit_vocab.shape)
        encoded = np.split(
            unit_vocab.of(tokens).astype(np.min_scalar_type(unit_vocab.shape.units)),
            tokens.bounds[1:-1],
        )
        return {
            "doc_id": block["doc_id"],
            "units": list(map(np.ndarray.tobytes, encoded)),
        }

    shard = 1 + F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)).cast("int")
    path = new_scratch_path(docs.sparkSession, "units")
    shards_df = map_blocks(docs, encode, "doc_id long, units binary").withColumn(
        "shard", shard
    )
    shards_df = shards_df.withColumn("round", F.length(F.bin("shard")) - 1)
    shards_df.write.partitionBy("round").parquet(path)
    return docs.sparkSession.read.schema(shards_df.schema).parquet(path)


def _train_and_average(
    shards_df: DataFrame, unit_vocab: UnitVocabulary, state: np.ndarray, seen: int
) -> np.ndarray:
    """Train one replica per shard and return the token-weighted mean state, aggregated row by row in Spark."""
    config = unit_vocab.shape
    batch_size = min(max(seen // _STEPS_PER_GROWTH, _SMALLEST_BATCH), _LARGEST_BATCH)

    def train_shard(shard: pa.Table) -> pa.Table:
        encoded = shard.sort_by("doc_id")["units"].to_pylist()
        unit_dtype = np.min_scalar_type(config.units)
        targets = np.frombuffer(b"".join(encoded), unit_dtype)
        contexts = unit_vocab.contexts(
            targets, lengths_to_offsets(list(map(len, encoded))) // unit_dtype.itemsize
        )
        network = LogBilinearModel(config, state, unit_vocab.masses)
        rng = np.random.default_rng([config.seed, shard["shard"][0].as_py()])
        for batch in np.array_split(
            rng.permutation(len(targets)), math.ceil(len(targets) / batch_size)
        ):
            network.learn(
                contexts.take(batch, axis=0).astype(np.int64),
                targets[batch].astype(np.int64),
                rng,
            )
        row_ids = np.arange(len(state) + 1)
        weighted_state = to_list_array(
            network.state.ravel() * np.float64(len(targets)),
            row_ids * config.dimensions,
        )
        return pa.table(
            {
                "row": row_ids[:-1],
                "seen": np.full(len(state), len(targets)),
                "sum": weighted_state,
            }
        )

    replicas_df = shards_df.groupBy("shard").applyInArrow(
        train_shard, "row long, seen long, sum array<double>"
    )
    mean = F.array(
        *[F.sum(F.col("sum")[dim]) / F.sum("seen") for dim in range(config.dimensions)]
    )
    means = replicas_df.groupBy("row").agg(mean.alias("mean")).toArrow().sort_by("row")
    return (
        np.asarray(pc.list_flatten(means["mean"]))
        .astype(np.float32)
        .reshape(state.shape)
        if len(means)
        else state
    )


def score_documents(
    df: DataFrame, model: LanguageModel, head_entries: int = HEAD_ENTRIES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` per document.

    ``n_known`` counts in-vocabulary tokens. Both scores are log10 probabilities of the whole text: ``base_score``
    under an add-one unigram model, and ``score`` under the network. A null or empty text consists of only the end
    token. Rows are deduplicated by ``doc_id``, rows with a null ``doc_id`` are dropped, and other columns are ignored.
    """
    unit_vocab, state = model.units, model.state

    def extract_features(block: pa.RecordBatch) -> BlockFeatures:
        tokens = _tokenize(block["text"], unit_vocab.shape)
        contexts = unit_vocab.contexts(targets := unit_vocab.of(tokens), tokens.bounds)
        log_probs = LogBilinearModel(
            unit_vocab.shape, state, unit_vocab.masses
        ).log_probabilities(contexts, targets)
        row_ids = segment_ids(tokens.bounds)
        per_count = np.bincount(
            row_ids, log_probs - np.log(np.maximum(unit_vocab.masses, 1))[targets]
        ) / math.log(10)
        return BlockFeatures(
            tokens.keys,
            row_ids,
            {"n_tokens": np.diff(tokens.bounds), "per_count": per_count},
        )

    lookup_df = model.vocabulary.withColumn("value", F.log10(F.col("uses") + 1))
    return lookup_and_sum(
        documents(df),
        lookup_df,
        extract_features,
        "n_tokens long, per_count double",
        head_entries,
    ).select(
        "doc_id",
        "n_tokens",
        F.col("found").alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("total")
            - F.col("n_tokens") * math.log10(model.train_tokens + model.types + 1)
        ).alias("base_score"),
        (F.col("total") + F.col("per_count")).alias("score"),
    )
