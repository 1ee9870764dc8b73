"""Helpers for building small test corpora. All texts, insults and credentials are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "fr": "é ou ai eau ç oi que è le ment".split(),
}
_FUNCTION_WORDS = {
    "en": "the of and to a in".split(),
    "fr": "de la et un les du".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "É É é 😀 x\0y #|<>",
    "a\n\na\n a\nA\n",
    "x" * 50_000,
    "ha " * 200,
]


def generate_prose(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate synthetic text with sentence and line breaks, deterministically for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_FUNCTION_WORDS[lang])
        return "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 5)))

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0]
        for _ in range(num_words)
    ).strip()


def words_of(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def replace_words(text: str, replacements: dict[int, str]) -> str:
    """Replace the words at the given indices and rejoin the text with single spaces."""
    return " ".join(
        replacements.get(index, word) for index, word in enumerate(words_of(text))
    )


def table(texts: Sequence[str | None], **labels: Iterable[str | None]) -> pa.Table:
    """Build an Arrow table of documents with a zero-based ``doc_id`` and optional extra string columns."""
    columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **labels}.items()
    }
    return pa.table({"doc_id": pa.array(range(len(texts)), pa.int64()), **columns})


def make_corpus_df(
    spark: SparkSession, texts: Sequence[str | None], **labels: Iterable[str | None]
) -> DataFrame:
    """Return the result of :func:`table` as a DataFrame coalesced to two partitions."""
    return spark.createDataFrame(table(texts, **labels)).coalesce(2)


def query_documents(sql: str, documents: pa.Table) -> list[tuple]:
    """Run a DuckDB query against ``documents`` and return the rows sorted by ID."""
    with duckdb.connect() as connection:
        return sorted(connection.register("documents", documents).sql(sql).fetchall())
