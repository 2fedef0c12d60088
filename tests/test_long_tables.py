"""Checks of very many rows count the same failures as those of few."""

from __future__ import annotations
from roomledger.operators.quality import rows as R


def test_repeated_values_of_a_long_table_equal_those_of_any(spark, monkeypatch):
    rows = spark.createDataFrame([(k,) for k in ["a", "b", "b", None, None, "c", "c", "c"]], "k string")
    expected = [("b", 2), ("c", 3)]
    for few in (10, 1):
        monkeypatch.setattr(R, "FEW_HASHES", few)
        assert sorted(map(tuple, R.unique_in_long_table(rows, "k", values_per_task=2).collect())) == expected
    assert sorted(map(tuple, R.unique(rows, "k").collect())) == expected
