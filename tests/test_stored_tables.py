"""Tests for keyed stored tables: compaction, deletes, concurrent writers and single-partition reads."""

import random

import pytest

from tenderloom.schemas import STRING, record
from tenderloom.sources import stored
from tenderloom.sources.batches import BatchLog, ConcurrentWriteError
from tenderloom.sources.stored import StoredTable
from tests.support import collect_sorted_rows, make_string_df

ROW_SCHEMA = record(key=STRING, part=STRING, value=STRING)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), ROW_SCHEMA, ["key", "part"], "part")


def rows(spark, *keys, value="v"):
    return make_string_df(
        spark, ROW_SCHEMA.names, *[(key, f"0{int(key) % 2}", value) for key in keys]
    ).coalesce(1)


def inject_concurrent_write(monkeypatch, concurrent_write):
    """Run ``concurrent_write`` after the next batch's data is written but before it is committed."""
    original_write_text = stored.write_text

    def patched_write_text(*args):
        monkeypatch.setattr(stored, "write_text", original_write_text)
        concurrent_write()
        original_write_text(*args)

    monkeypatch.setattr(stored, "write_text", patched_write_text)


def test_auto_compaction_limits_batch_count_across_upserts_and_deletes(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "FOLD_EVERY", 3)
    rng, expected, batch_counts = random.Random(1), {}, []
    for step in range(13):
        *upserted_keys, deleted_key = rng.sample("012345", 3)
        table.upsert(
            rows(spark, *upserted_keys, value=str(step)),
            removed=rows(spark, deleted_key),
        )
        expected |= dict.fromkeys(upserted_keys, str(step)) | {deleted_key: None}
        batch_counts.append(len(BatchLog(spark, str(tmp_path)).current()))
        if step % 3 != 1:
            assert dict(collect_sorted_rows(table.read(), "key", "value")) == {
                key: value for key, value in expected.items() if value
            }
    assert batch_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2, 3]


def test_out_of_order_upserts_keep_highest_version_after_compaction_and_reopen(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "FOLD_EVERY", 2)
    schema = record(key=STRING, version=STRING, value=STRING)
    table = StoredTable(spark, str(tmp_path), schema, ["key"], precedence=["version"])
    for step, (key_version, null_key_version) in enumerate(
        [("5", "1"), ("1", "3"), (None, "3"), ("4", "2"), ("2", None)]
    ):
        table.upsert(
            make_string_df(
                spark,
                schema.names,
                ("k", key_version, str(step)),
                (None, null_key_version, str(step)),
            )
        )
    reopened = StoredTable.open(spark, str(tmp_path))
    expected = [(None, "3", "2"), ("k", "5", "0")]
    assert collect_sorted_rows(reopened.read()) == expected
    reopened.compact()
    assert (
        collect_sorted_rows(BatchLog(spark, str(tmp_path)).read("rows"), *schema.names)
        == expected
    )
    with pytest.raises(ValueError, match="cannot be removed"):
        table.upsert(table.read(), removed=table.read())


def test_compaction_preserves_concurrent_upsert(spark, table, monkeypatch):
    table.upsert(rows(spark, "1"))
    table.upsert(rows(spark, "2"))
    inject_concurrent_write(
        monkeypatch, lambda: table.upsert(rows(spark, "2", "3", value="late"))
    )
    assert len(table.compact()) == 2
    assert collect_sorted_rows(table.read()) == [
        ("1", "01", "v"),
        ("2", "00", "late"),
        ("3", "01", "late"),
    ]


def test_conflicting_upsert_fails_and_succeeds_on_retry(spark, table, monkeypatch):
    inject_concurrent_write(monkeypatch, lambda: table.upsert(rows(spark, "1")))
    with pytest.raises(ConcurrentWriteError):
        table.upsert(rows(spark, "2"))
    assert collect_sorted_rows(table.read(), "key") == [("1",)]
    table.upsert(rows(spark, "2"))
    assert collect_sorted_rows(table.read(), "key") == [("1",), ("2",)]


def test_stale_claim_from_crashed_writer_does_not_block_upsert(spark, table, tmp_path):
    (tmp_path / "_claims").mkdir()
    (tmp_path / "_claims" / "000000001").touch()
    table.upsert(rows(spark, "1"))
    assert collect_sorted_rows(table.read(), "key") == [("1",)]
