"""Tests for the word-level perplexity threshold on words that are rare in the corpus."""

import random
import string

from tenderloom.llm.quality import evaluate_quality
from tests.llm.texts import make_corpus_df
from tests.support import collect_sorted_rows


def test_rejects_garbled_content_words_despite_normal_word_shapes(spark):
    rng = random.Random(8)

    def generate_word():
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    def generate_text(noise_rate):
        content_words = [
            generate_word() if rng.random() < noise_rate else rng.choice(vocabulary)
            for _ in range(100)
        ]
        return " ".join(
            f"{rng.choice(['the', 'of', 'and', 'to'])} {word}" for word in content_words
        )

    # Synthetic texts: typical ones, some with many out-of-vocabulary words, and some deliberately garbled.
    vocabulary = [generate_word() for _ in range(3_000)]
    texts = [
        generate_text(noise_rate) for noise_rate in [0.05] * 400 + [0.3] * 10 + [1] * 10
    ]
    quality_df = evaluate_quality(
        make_corpus_df(spark, texts, lang=["en"] * len(texts))
    )
    assert quality_df.filter(
        "perplexity between min_perplexity and max_perplexity"
    ).count() == len(texts)
    for reject_condition in ("not kept", "word_perplexity > max_word_perplexity"):
        assert collect_sorted_rows(quality_df.filter(reject_condition), "doc_id") == [
            (doc_id,) for doc_id in range(410, 420)
        ]


def test_keeps_text_that_mixes_corpus_languages(spark):
    rng = random.Random(9)

    def generate_text(*languages):
        content_words = [
            f"{rng.choice(languages)}{rng.randrange(3_000)}" for _ in range(100)
        ]
        return " ".join(
            f"{rng.choice(['a', 'in', 'de', 'on'])} {word}" for word in content_words
        )

    # Synthetic texts.
    texts = [generate_text(language) for language in ["en"] * 400 + ["fr"] * 400] + [
        generate_text("en", "fr", "fr", "fr", "fr")
    ]
    assert (
        evaluate_quality(
            make_corpus_df(spark, texts, lang=["en"] * 400 + ["fr"] * 400 + ["en"])
        )
        .filter("not kept")
        .isEmpty()
    )
