"""Text files give back every value as it was written."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql.types import StructType

from roomledger.sources.schemas import raw_schema
from roomledger.sources.text import read_text_table, write_text_table


def test_values_survive_a_round_trip(spark, tmp_path):
    rng = random.Random(8)
    parts = ['"', ",", "\\", "\n", "\r", "\r\n", "\t", " ", "'", "#", "a", "é", "🎉", " ", "NULL", '""', '\\"', " ", ";"]
    texts = [None, "", " ", '"', "\\", "\n", ",", "null", *("".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(400))]
    rows = [(i, None if i % 7 == 0 else i, dt.date(2020, 1, 1 + i % 28) if i % 5 else None, text, rng.choice(texts),
             None if i % 3 == 0 else i % 5, rng.choice(texts), dt.datetime(2025, 3, 30, 1, i % 60, 0, i)) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, raw_schema("raw_reviews_archive"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    write_text_table(table.repartition(3), f"{tmp_path}/first", rows_per_file=50)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        again = read_text_table(spark, f"{tmp_path}/first", table.schema)
        write_text_table(again, f"{tmp_path}/second")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for path in ("first", "second"):
        got = read_text_table(spark, f"{tmp_path}/{path}", table.schema)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, table.collect())), path


def test_wrong_types_and_headers_are_errors(spark, tmp_path):
    write_text_table(spark.createDataFrame([("x", "1")], "a string, b string"), str(tmp_path))
    for schema in ("a int, b int", "b string, a string"):
        with pytest.raises(Exception, match="(?i)malformed|header|schema"):
            read_text_table(spark, str(tmp_path), StructType.fromDDL(schema)).collect()
