"""Tests for every report and pipeline stage on nulls, duplicate rows, column name collisions and empty tables, plus an end-to-end run."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tenderloom.llm import queries
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, table, replace_words
from tests.support import collect_sorted_rows

REPORTS = [
    queries.near_duplicates,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.benchmark_contamination,
    queries.token_files,
    queries.source_mix,
    queries.secret_spans,
    queries.repeated_passages,
    queries.shared_lines,
    queries.bpe_round_trip,
    queries.tokenizer_alignment,
]
CONFLICTING_COLUMN_NAMES = "kept kept_id class_id contaminated size taken words copy_of row _rank count key score ids a a.b".split()
TEXTS = [
    generate_prose(1, 80),
    generate_prose(1, 80),
    generate_prose(2, 20_000),
    *EDGE_CASE_TEXTS,
]


def write_data_dir(data_dir, documents, benchmark_texts):
    data_dir.mkdir()
    labels = pa.table({"doc_id": [0, 0, 1, 2, None], "toxic": [0, 1, None, 0, 1]})[
        : len(documents)
    ]
    benchmark = table(benchmark_texts).rename_columns(["item_id", "text"])
    for name, arrow_table in {
        "documents": documents,
        "benchmark": benchmark,
        "labels": labels,
    }.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd():
    nulls = [None] * len(TEXTS)
    rows = table(
        TEXTS,
        lang=nulls,
        source=nulls,
        **dict.fromkeys(CONFLICTING_COLUMN_NAMES, TEXTS[::-1]),
    )
    null_id_row = rows[:1].set_column(0, "doc_id", pa.nulls(1, pa.int64()))
    return pa.concat_tables(
        [rows, rows[:1], rows[:1].set_column(1, "text", pa.array([""])), null_id_row]
    )


@pytest.fixture(scope="module")
def results(spark, odd, tmp_path_factory):
    """Map each job to futures of (dtypes, rows) for both datasets. Jobs run concurrently because each mostly waits."""
    root = tmp_path_factory.mktemp("corpora")
    data_dirs = [
        write_data_dir(root / "odd", odd, [TEXTS[2][-400:], None]),
        write_data_dir(root / "empty", odd[:0], []),
    ]

    def run_stage(stage, spark, data_dir):
        return stage(
            spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
        )

    def run_job(job, data_dir):
        return (result_df := job(spark, data_dir)).dtypes, collect_sorted_rows(
            result_df
        )

    jobs = {
        name: partial(run_stage, stage) for name, stage in corpus_pipeline.STAGES
    } | {job: job for job in REPORTS}
    with ThreadPoolExecutor(4) as pool:
        return {
            name: [pool.submit(run_job, job, data_dir) for data_dir in data_dirs]
            for name, job in jobs.items()
        }


@pytest.mark.parametrize("report", REPORTS)
def test_report_has_one_row_per_document(results, report):
    (dtypes, rows), (empty_dtypes, empty_rows) = (
        future.result() for future in results[report]
    )
    duplicate_ids = [0, 0] if report is queries.token_files else []
    assert [row[0] for row in rows] == [*duplicate_ids, *range(len(TEXTS))]
    assert {
        name for row in rows for value, (name, _) in zip(row, dtypes) if value is None
    } <= {"lang", "source"}
    assert (empty_dtypes, empty_rows) == (dtypes, [])


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality", {0, 1, 2}),
        ("near_duplicates", {0, 2, 3, *range(6, 11)}),
        ("decontamination", {0, 1, *range(3, 11)}),
        ("mixing", {0, 1, 2, *range(6, 11)}),
    ],
)
def test_stage_preserves_input_columns_and_values(results, odd, stage, kept):
    (dtypes, rows), (empty_dtypes, empty_rows) = (
        future.result() for future in results[stage]
    )
    assert [name for name, _ in dtypes] == odd.column_names and (
        empty_dtypes,
        empty_rows,
    ) == (dtypes, [])
    assert {row[0] for row in rows} == kept and (
        stage == "mixing" or len(rows) == len(kept)
    )
    assert all(
        row[1] == TEXTS[row[0]] and set(row[4:]) == {TEXTS[~row[0]]} for row in rows
    )


def test_output_stage_writes_all_tokens_for_rows_with_non_null_id(
    results, tokenizer_file
):
    (dtypes, rows), (empty_dtypes, empty_rows) = (
        future.result() for future in results["token_output"]
    )
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [text or "" for text in TEXTS], add_special_tokens=False
    )
    lengths = [len(encoding.ids) + 1 for encoding in encodings]
    assert [row[2] for row in rows] == [1, lengths[0], *lengths] and (
        empty_dtypes,
        empty_rows,
    ) == (dtypes, [])


def test_pipeline_applies_every_stage_end_to_end(spark, tmp_path):
    clean_texts = [generate_prose(n, 200) for n in range(30)]
    benchmark_text = generate_prose(99, 25)
    rejected_texts = [
        "too short",
        "again " * 99,
        clean_texts[3],
        replace_words(clean_texts[4], {50: "changed"}),
        f"{generate_prose(98, 150)} {benchmark_text}",
    ]
    documents = table(
        [*clean_texts, *rejected_texts],
        lang=["en"] * 35,
        source=["a"] * 10 + ["b"] * 25,
    )
    output_df = corpus_pipeline.run(
        spark,
        write_data_dir(tmp_path / "tables", documents, [benchmark_text]),
        str(tmp_path / "tokens"),
    )
    copy_counts = Counter(
        doc_id for (doc_id,) in collect_sorted_rows(output_df, "doc_id")
    )
    assert sorted(copy_counts) == list(range(30)) and all(
        copy_counts[doc_id] == 2 for doc_id in range(10)
    )
    assert copy_counts.total() in (45, 46) and list((tmp_path / "tokens").glob("*.zst"))
    schedule_df = spark.read.parquet(f"{tmp_path}/tokens/schedule")
    scheduled_ids = [
        doc_id
        for *_, doc_id in collect_sorted_rows(schedule_df, "slot", "offset", "doc_id")
    ]
    assert Counter(scheduled_ids) == copy_counts
    assert all(
        {doc_id < 10 for doc_id in scheduled_ids[start : start + 8]} == {True, False}
        for start in range(0, 40, 8)
    )
