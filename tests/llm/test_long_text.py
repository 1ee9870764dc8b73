"""Tests for every report and pipeline stage on a 10 MB document, several times the block size."""

import base64
import random
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from tenderloom.llm import queries
from tests.llm.test_odd_input import REPORTS, write_data_dir
from tests.llm.texts import generate_prose, table, words_of


@pytest.fixture(scope="module")
def text():
    # Synthetic text: prose, then a base64 blob that resembles one long secret key, then a benchmark passage.
    rng = random.Random(1)
    words = words_of(generate_prose(1, 50_000))
    lines = [" ".join(rng.choices(words, k=100)) for _ in range(11_000)]
    return "\n".join(
        [
            *lines,
            base64.b64encode(rng.randbytes(2_500_000)).decode(),
            generate_prose(2, 40),
        ]
    )


@pytest.fixture(scope="module")
def long_rows(spark, text, tmp_path_factory):
    """Map each job to a future holding its output rows for the long document."""
    documents = table([generate_prose(2, 40), text], lang=["en"] * 2, source=["a"] * 2)
    data_dir = write_data_dir(
        tmp_path_factory.mktemp("long") / "tables", documents, [generate_prose(2, 40)]
    )

    def run_job(job, *inputs):
        return job(spark, *inputs, data_dir).filter("doc_id = 1").collect()

    with ThreadPoolExecutor(4) as pool:
        docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
        stage_futures = {
            name: pool.submit(run_job, stage, docs_df)
            for name, stage in corpus_pipeline.STAGES
        }
        return stage_futures | {
            report: pool.submit(run_job, report) for report in REPORTS
        }


def test_reports_process_entire_text(long_rows, text):
    (report_rows,), n_words = zip(
        *[long_rows[report].result() for report in REPORTS], strict=True
    ), len(words_of(text))
    row_by_report = dict(zip(REPORTS, report_rows))
    assert len(text) > 10_000_000
    assert (
        row_by_report[queries.quality_verdicts].n_words
        == row_by_report[queries.source_mix].size
        == n_words
    )
    assert row_by_report[queries.language_model_scores].n_tokens == n_words + 1
    assert row_by_report[queries.toxicity_scores].n_windows >= n_words / 16
    assert (
        row_by_report[queries.token_files].n_tokens
        == row_by_report[queries.bpe_round_trip].n_tokens + 1
    )
    assert (
        abs(
            row_by_report[queries.tokenizer_alignment].n_a
            - row_by_report[queries.bpe_round_trip].n_tokens
        )
        <= 2
    )
    assert (
        f"random:{text.rindex('==') - 3_333_334}:{text.rindex('==')}"
        in row_by_report[queries.secret_spans].spans
    )
    assert (
        row_by_report[queries.benchmark_contamination].matched_words
        == row_by_report[queries.repeated_passages].n_removed
        == 40
    )
    assert (
        row_by_report[queries.shared_lines].n_dropped > 0
        and not row_by_report[queries.near_duplicates].is_duplicate
    )


def test_stages_preserve_full_text_or_drop_document(long_rows, text):
    rows_by_stage = {
        name: long_rows[name].result() for name, _ in corpus_pipeline.STAGES
    }
    assert rows_by_stage.pop("token_output") == long_rows[queries.token_files].result()
    assert [
        len(rows_by_stage[name])
        for name in ("near_duplicates", "decontamination", "mixing")
    ] == [1, 0, 2]
    assert all(row.text == text for rows in rows_by_stage.values() for row in rows)
