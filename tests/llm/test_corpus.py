"""Tests for dropping rejected documents with broadcast and shuffle joins."""

import pytest

from tenderloom.llm.corpus import drop_documents
from tenderloom.session import session_settings
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("max_broadcast_ids", "join"), [(4, "BroadcastHashJoin"), (3, "SortMergeJoin")]
)
def test_rejected_ids_are_broadcast_only_within_limit(
    spark, capsys, max_broadcast_ids, join
):
    rows = [(1, "stays", 2), (2, "goes", 1), (3, None, None), (None, "has no id", 4)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, rejected_id long")
    rejected_df = spark.createDataFrame([(2,), (2,), (9,), (None,)], "doc_id long")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = drop_documents(docs_df, rejected_df, max_broadcast_ids)
        filtered_df.explain()
        assert collect_sorted_rows(filtered_df) == [(1, "stays", 2), (3, None, None)]
    assert join in capsys.readouterr().out
