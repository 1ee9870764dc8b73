"""Test language model, quality, toxicity and secret scoring against reference implementations and held-out rows."""

import hashlib
import math
import random
import re
import string
import zlib
from collections import Counter, defaultdict
from functools import cache
from importlib import import_module

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tenderloom.llm import queries, sql
from tenderloom.llm.kneser_ney import log_probabilities, train_kneser_ney
from tenderloom.llm.lm_scoring import score_documents, train_language_model
from tenderloom.llm.log_bilinear import ModelConfig, LogBilinearModel
from tenderloom.llm.quality import evaluate_quality, train_quality_models
from tenderloom.llm.secret_scan import (
    find_secrets,
    generate_labeled_samples,
    train_randomness_model,
)
from tenderloom.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm import plain_rules
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    query_documents,
    make_corpus_df,
    generate_prose,
    table,
    replace_words,
    words_of,
)
from tests.support import physical_plan, collect_sorted_rows


def test_unigram_scores_match_sql_and_network_outperforms_them_on_held_out_text(
    spark, stored
):
    texts = [
        *[generate_prose(n, 400, "fr" if n % 2 else "en") for n in range(200)],
        *EDGE_CASE_TEXTS,
    ]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(texts))
    ]
    scores = collect_sorted_rows(queries.language_model_scores(spark, stored(texts)))
    expected = query_documents(
        sql.UNIGRAM_SCORES, table(texts).append_column("held_out", pa.array(held_out))
    )
    assert [row[:6] for row in scores] == [
        (*row[:5], pytest.approx(row[5])) for row in expected
    ]
    assert [row[:6] for row in scores] == list(
        map(pytest.approx, plain_rules.unigram_scores(texts, held_out))
    )
    assert all(-math.inf < score < 0 for *_, score in scores)
    assert all(
        score > baseline + 0.1 * tokens
        for _, is_held_out, tokens, _, _, baseline, score in scores[:200]
        if is_held_out
    )


def test_scores_are_independent_of_broadcast_vocabulary_size(spark, as_if_large):
    docs = make_corpus_df(
        spark,
        [
            "one two three four five " * 20_000,
            "five four three two one " * 20_000,
            generate_prose(1, 300),
        ],
    )
    model = train_language_model(docs.where("doc_id != 1"))
    broadcast_rows, joined_rows = (
        collect_sorted_rows(score_documents(docs, model, head_entries))
        for head_entries in (10_000, 20)
    )
    assert joined_rows == [pytest.approx(row) for row in broadcast_rows]
    assert (
        broadcast_rows[0][4] == pytest.approx(broadcast_rows[1][4])
        and broadcast_rows[0][5] > broadcast_rows[0][4] > broadcast_rows[1][5]
    )


def test_training_is_partition_invariant(spark):
    docs = make_corpus_df(spark, [generate_prose(n, 400) for n in range(100)])
    single_partition, multi_partition = (
        train_language_model(docs.repartition(count), shard_tokens=7_000)
        for count in (1, 32)
    )
    assert np.allclose(
        single_partition.state, multi_partition.state
    ) and not np.allclose(
        single_partition.state, ModelConfig().initial_state(), atol=0.1
    )


def make_small_network():
    """Return the config, randomly initialized state, sample contexts and target units for a nine-unit network."""
    config = ModelConfig(branching=3, dimensions=4, context=2, noise_samples=3)
    rng = np.random.default_rng(1)
    state = config.initial_state()
    state[: len(state) // 2] = rng.normal(0, 0.7, (len(state) // 2, 4))
    return config, state, rng.integers(10, size=(50, 2)), rng.integers(9, size=50)


def reference_scores(parameters, context, node):
    inputs, positions, outputs = np.split(parameters, [10, 12])
    return outputs[3 * node : 3 * node + 3] @ sum(
        inputs[unit] * weights for unit, weights in zip(context, positions)
    )


def test_network_probabilities_match_two_level_softmax():
    (config, state, contexts, units), masses = make_small_network(), np.arange(
        1.0, 10
    ).reshape(3, 3)

    def softmax_probability(context, node, prior, choice):
        unnormalized = prior * np.exp(reference_scores(state, context, node))
        return unnormalized[choice] / unnormalized.sum()

    expected = [
        softmax_probability(context, 0, masses.sum(axis=1), group)
        * softmax_probability(context, 1 + group, masses[group], member)
        for context, group, member in zip(contexts, *np.divmod(units, 3))
    ]
    actual = LogBilinearModel(config, state, masses.ravel()).log_probabilities(
        contexts, units
    )
    assert np.exp(actual) == pytest.approx(expected, rel=1e-4)


def test_training_step_matches_numerical_gradient_of_nce_objective():
    """With uniform masses and as many noise samples as classes, stratified sampling draws each class exactly once."""
    config, state, contexts, units = make_small_network()

    def objective(parameters):
        total = 0
        for context, group, member in zip(contexts, *np.divmod(units, 3)):
            for node, choice in ((0, group), (1 + group, member)):
                data_posterior = 1 / (
                    1 + 3 * np.exp(-reference_scores(parameters, context, node))
                )
                total += (
                    np.log(data_posterior[choice]) + np.log(1 - data_posterior).sum()
                )
        return total

    before = state[: len(state) // 2].astype(float)
    network = LogBilinearModel(config, state, np.ones(9))
    network.learn(contexts, units, np.random.default_rng(2))
    after, squared_gradients = np.split(network.state, 2)
    perturbations = 1e-6 * np.eye(before.size).reshape(-1, *before.shape)
    numerical_gradient = [
        (objective(before + delta) - objective(before - delta)) / 2e-6
        for delta in perturbations
    ]
    assert (
        (after - before) * np.sqrt(squared_gradients) / config.learning_rate
    ).ravel() == pytest.approx(numerical_gradient, abs=1e-3)


def test_many_words_with_same_suffix_get_distinct_units(spark):
    model = train_language_model(
        make_corpus_df(spark, [" ".join(f"w{n}ing" for n in range(3_000))])
    )
    assert len(model.units.shortlist) == model.types == 3_001


def reference_kneser_ney(sentences):
    """Fit a textbook Kneser-Ney trigram model and return a function that computes a sentence's log probability."""

    def trigrams(words):
        padded = ["<s>", "<s>", *words, "</s>"]
        return list(zip(padded, padded[1:], padded[2:]))

    counts = {3: Counter(gram for words in sentences for gram in trigrams(words))}
    for order in (2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])
    successors = defaultdict(dict)
    counts_of_counts = {
        order: Counter(grams.values()) for order, grams in counts.items()
    }
    for gram, count in (counts[1] | counts[2] | counts[3]).items():
        successors[gram[:-1]][gram[-1]] = count

    def discount(order, count):
        n, k = counts_of_counts[order], min(count, 3)
        estimate = (
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            if n[k] and n[1] + n[2]
            else 0
        )
        return estimate if 0 < estimate < k else k / 2

    @cache
    def context_totals(context):
        successor_counts = successors[context].values()
        return sum(
            discount(len(context) + 1, count) for count in successor_counts
        ), sum(successor_counts)

    def probability(gram):
        if not gram:
            return 1 / (len(counts[1]) + 1)
        if not (successor_counts := successors[gram[:-1]]):
            return probability(gram[1:])
        gram_count, (backoff_mass, total) = successor_counts.get(
            gram[-1], 0
        ), context_totals(gram[:-1])
        return (
            gram_count
            - discount(len(gram), gram_count)
            + backoff_mass * probability(gram[1:])
        ) / total

    return lambda words: sum(math.log(probability(gram)) for gram in trigrams(words))


def test_kneser_ney_matches_reference_per_language(spark):
    rng, langs = random.Random(4), ["en", None] * 20
    texts = [
        " ".join(rng.choices("abcdefghijkl", [1 / n for n in range(1, 13)], k=n))
        for n in range(40)
    ]
    texts[-1] += " Unseen a"
    docs = make_corpus_df(spark, [*texts, "a b"], lang=[*langs, "unknown"])
    model = train_kneser_ney(docs.where("doc_id < 30"))
    reference_models = [
        reference_kneser_ney(list(map(words_of, texts[start:30:2])))
        for start in range(2)
    ]
    expected = [
        pytest.approx(reference_models[doc_id % 2](words_of(text)))
        for doc_id, text in enumerate(texts)
    ]
    for head_entries in (10_000, 30):
        scored_df = log_probabilities(
            docs, model, lambda _, words: {"n": words.counts}, "n long", head_entries
        )
        assert [
            score
            for _, score in collect_sorted_rows(scored_df, "doc_id", "log_probability")
        ] == [*expected, None]


def test_kneser_ney_handles_large_vocabulary_with_salted_hot_contexts(
    spark, as_if_large
):
    texts = [generate_prose(n, 500) for n in range(40)]
    assert len({word for text in texts[:35] for word in words_of(text)}) > 4_096
    docs = make_corpus_df(spark, texts, lang=["en"] * 40)
    scored_df = log_probabilities(docs, train_kneser_ney(docs.where("doc_id < 35")))
    tokenized_texts = list(map(words_of, texts))
    expected = list(map(reference_kneser_ney(tokenized_texts[:35]), tokenized_texts))
    assert [
        score
        for _, score in collect_sorted_rows(scored_df, "doc_id", "log_probability")
    ] == pytest.approx(expected)


def test_quality_metrics_match_sql_and_low_and_high_outliers_are_rejected(spark):
    rng = random.Random(5)
    clean_texts = [
        generate_prose(n, 30 + n, "fr" if n % 2 else "en") for n in range(300)
    ]
    # Synthetic low-quality documents: a table with no prose, and random noise.
    table_text = " | ".join(f"cell{n}" for n in range(150))
    noise = " ".join("".join(rng.choices("aZ9é.,!~", k=5)) for _ in range(150))
    boundary_texts = [
        " ".join([*"abcde", *map(str, range(filler_count)), *"abcde"])
        for filler_count in (40, 39)
    ]
    texts = [
        *clean_texts,
        table_text,
        noise,
        *boundary_texts,
        "line one\nline one\n \n \nline one ",
        *EDGE_CASE_TEXTS,
    ]
    docs = make_corpus_df(
        spark, texts, lang=["fr" if n % 2 else None for n in range(len(texts))]
    )
    results = collect_sorted_rows(
        evaluate_quality(docs, models=train_quality_models(docs.where("doc_id <= 300")))
    )
    assert [row[:7] for row in results] == query_documents(
        sql.QUALITY_MEASURES, table(texts)
    )
    assert [row[1:7] for row in results] == list(
        map(plain_rules.quality_measures, texts)
    )
    assert [row[0] for row in results if row[7]] == list(range(300))
    assert results[300][9] < results[300][10] and results[301][9] > results[301][11]
    assert [row[6] for row in results[300:304]] == [False, False, False, True]


def test_toxicity_model_classifies_held_out_documents(spark):
    # These insults are made up for the test.
    rng = random.Random(6)
    insults = ["Grobnik", "snarf!", "blarghead", "ZONKER,"]
    texts = [generate_prose(n, 40 + n) for n in range(400)]
    for doc_id in range(0, 400, 5):
        texts[doc_id] = replace_words(
            texts[doc_id], {39 + doc_id - 7 * n: rng.choice(insults) for n in range(2)}
        )
    docs = make_corpus_df(spark, [*texts, *EDGE_CASE_TEXTS])
    labels = spark.range(300).select(
        F.col("id").alias("doc_id"), (F.col("id") % 5 == 0).cast("int").alias("toxic")
    )
    scores = collect_sorted_rows(
        score_toxicity(docs, train_toxicity_model(docs, labels)).where("doc_id >= 300"),
        "doc_id",
        "score",
    )
    assert [
        doc_id for doc_id, score in scores if score >= queries.TOXICITY_THRESHOLD
    ] == list(range(300, 400, 5))
    assert all(0 <= score <= 1 for _, score in scores)


def test_toxicity_recall_and_false_positive_rate_on_held_out_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labeled_df = queries.toxicity_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    flag_rate_by_label = dict(
        collect_sorted_rows(
            labeled_df.where("held_out").groupBy("toxic").agg(F.avg("predicted"))
        )
    )
    assert flag_rate_by_label[1] > 0.85 and flag_rate_by_label[0] < 0.02


def reference_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    return sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )


def test_secret_spans_match_reference_regexes_and_include_random_keys(spark, stored):
    # These credentials are fake.
    rng = random.Random(7)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(30)
    ]
    texts = [f"😀 é {key} {generate_prose(n, 300)}" for n, key in enumerate(keys)]
    texts += [
        "ndhathheinedanonrethernd is a long word",
        f"😀 token=short ApiKey' : \"{'0af' * 8}\" secret=token=abcdef",
    ]
    texts += [
        f"xAKIA{'Z' * 15} AKIA{'Z' * 16}AKIA {'a' * 23} " * 2_000,
        "paſſword=abcdefg",
        *EDGE_CASE_TEXTS,
    ]
    report_df = queries.secret_spans(spark, stored(texts))
    actual = collect_sorted_rows(report_df)
    for text, (_, *counts, digest, spans) in zip(texts, actual, strict=True):
        expected_spans = [span for _, _, span in reference_spans(text)]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("random")
        ] == expected_spans
    assert [row[-1] for row in actual[:31]] == ["random:4:36"] * 30 + [""]
    assert not re.search("Python|Arrow|Pandas", physical_plan(report_df))


def test_markov_models_learn_from_custom_labels(spark):
    labeled_data = {
        "sample": ["abab é", "aaaaaabbbbbb", None, "ab"] * 50,
        "is_random": [True, False, True, None] * 50,
    }
    samples = spark.createDataFrame(pa.table(labeled_data))
    spans = find_secrets(
        make_corpus_df(spark, ["ab" * 8, "aabb" * 4, "ab" * 7]),
        train_randomness_model(samples),
    )
    assert collect_sorted_rows(spans) == [(0, [("random", 0, 16)]), (1, []), (2, [])]


def test_randomness_model_ignores_real_identifiers_and_detects_unseen_keys(
    spark, small_dir
):
    model = train_randomness_model(
        generate_labeled_samples(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    modules = map(
        import_module,
        (
            "builtins",
            "decimal",
            "locale",
            "logging",
            "os",
            "socket",
            "ssl",
            "unittest.mock",
        ),
    )
    identifiers = sorted(
        {
            name
            for module in [*modules, F]
            for name in dir(module)
            if len(name) >= model.min_length
        }
    )
    hard_negatives = [
        "RESPONSIBILITIES",
        "ACKNOWLEDGEMENTS",
        "DEFAULT_BUFFER_SIZE",
        "XMLHttpRequestUpload",
        "-" * 40,
    ]
    # These keys are fake.
    rng = random.Random(9)
    alphabets = (string.ascii_letters, string.ascii_uppercase, "abcdef")
    keys = [
        "".join(rng.choices(alphabet + string.digits, k=length))
        for alphabet in alphabets
        for length in [20, 32, 40] * 60
    ]

    def flag_rate(texts):
        return find_secrets(make_corpus_df(spark, texts), model, rules=()).where(
            F.size("spans") > 0
        ).count() / len(texts)

    assert (
        len(identifiers) > 250
        and flag_rate(identifiers) < 0.02
        and flag_rate(hard_negatives) == 0
    )
    assert flag_rate(keys) > 0.95
