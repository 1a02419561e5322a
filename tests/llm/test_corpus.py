"""Tests for helpers shared by the corpus operators."""

import pyarrow as pa

from skyledger.llm.corpus import deduplicate_by_id


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [
        {"doc_id": 1, "text": "b", "lang": "xx", "source": None},
        {"doc_id": 1, "text": "b", "lang": None, "source": "xx"},
        {"doc_id": 1, "text": "a", "lang": "yy", "source": "yy"},
    ]
    forward_result, reversed_result = (
        deduplicate_by_id(
            spark.createDataFrame(pa.Table.from_pylist(input_rows)).selectExpr(
                "*", "map(1, 2) AS `a.b`"
            )
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    assert [row.text for row in forward_result] == ["b"]
