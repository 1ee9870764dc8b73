"""Run each operator with production settings on a directory of ``documents``, ``benchmark`` and ``labels`` tables.

Reports have one row per document. Texts and spans are reported as digests so that runs are cheap to compare.
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderloom.llm.alignment import align_tokens, score_links
from tenderloom.llm.bpe import decode_documents, encode_documents
from tenderloom.llm.bpe_merges import MergeList
from tenderloom.llm.corpus import in_fold, read_corpus_table, total_text_bytes
from tenderloom.llm.decontamination import flag_contaminated
from tenderloom.llm.line_index import LineIndex
from tenderloom.llm.lm_scoring import score_documents, train_language_model
from tenderloom.llm.mixing import MixPlan, cyclic_weights, plan_mix
from tenderloom.llm.near_duplicates import cluster_near_duplicates
from tenderloom.llm.prefix_trie import build_trie, compute_terminal_digests
from tenderloom.llm.quality import evaluate_quality
from tenderloom.llm.secret_scan import (
    PATTERN_RULES,
    RANDOM_KIND,
    find_secrets,
    generate_labeled_samples,
    train_randomness_model,
)
from tenderloom.llm.substrings import remove_repeated_substrings
from tenderloom.llm.token_output import audit_tokens, write_tokens
from tenderloom.llm.tokenizer_pair import TokenizerPair
from tenderloom.llm.toxicity import score_toxicity, train_toxicity_model
from tenderloom.storage import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.3


def _model_path(filename: str, tokenizer_dir: str | None) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"


def production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with source weights cycling through 5, 2 and 1 and at most two epochs each."""
    return plan_mix(docs, cyclic_weights(5, 2, 1), scale=1.5, max_epochs=2)


def production_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to ``output`` (a scratch directory by default) and return their audit report."""
    output_dir = output or new_scratch_path(docs.sparkSession, "tokens")
    write_tokens(
        docs, output_dir, _model_path(TOKENIZER_FILE, tokenizer_dir), EOS_TOKEN_ID
    )
    return audit_tokens(docs.sparkSession, output_dir)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with one seventh of the documents held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    scores = score_documents(docs, train_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained with a quarter of the labels held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    scores = score_toxicity(
        docs,
        train_toxicity_model(
            docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
        ),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_windows",
        "n_suspect",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def token_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write token files and read them back to report the location of each document's token IDs."""
    return production_tokens(read_corpus_table(spark, data_dir, "documents"), output)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the production mix samples from each document."""
    return production_mix(read_corpus_table(spark, data_dir, "documents")).documents


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts and a digest of the pattern matches, plus a list of all spans."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_secrets(
        docs, train_randomness_model(generate_labeled_samples(docs))
    ).select(
        "doc_id",
        *[count_spans(rule.kind) for rule in PATTERN_RULES],
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, perplexity and ``kept`` flag."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's removed word count and a digest of the remaining words."""
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    cleaned = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def shared_lines(
    spark: SparkSession, data_dir: str, index_folder: str | None = None
) -> DataFrame:
    """Drop lines seen in an earlier document and return the dropped line count and a digest of the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    index = LineIndex.create(
        spark,
        index_folder or new_scratch_path(spark, "line_index"),
        total_text_bytes(docs),
    )
    index.insert(docs)
    return index.deduplicate(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    merges = MergeList.load(_model_path(TOKENIZER_FILE, tokenizer_dir))
    encoded = encode_documents(read_corpus_table(spark, data_dir, "documents"), merges)
    ids_csv = F.array_join(F.col("ids").cast("array<string>"), ",")
    with_stats = encoded.withColumns(
        {"n_tokens": F.size("ids").cast("long"), "ids_sha256": F.sha2(ids_csv, 256)}
    )
    return (
        decode_documents(with_stats, merges)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align the output of two tokenizers for each document and score the alignment links by corpus frequency."""
    pair = TokenizerPair(
        *(
            _model_path(name, tokenizer_dir)
            for name in (TOKENIZER_FILE, SENTENCEPIECE_MODEL_FILE)
        )
    )
    aligned = align_tokens(read_corpus_table(spark, data_dir, "documents"), pair)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return score_links(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
        "n_group_links",
    )


def describe_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the prefix trie's nodes, each with a digest of the IDs of the conversations that end there."""
    trie = build_trie(turns, conversations)
    nodes = trie.nodes.join(
        compute_terminal_digests(trie.endings).hint("merge"), "node", "left"
    )
    return nodes.fillna({"ends_sha256": hashlib.sha256().hexdigest()}).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "ends_sha256",
    )
