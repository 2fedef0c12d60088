"""Written tables take little disk."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from roomledger.sources.sinks import write_counted


def test_written_keys_take_half_of_their_text(spark, tmp_path):
    keys = spark.range(100_000).select(F.md5(F.col("id").cast("string")).alias("key"))
    assert write_counted(keys, str(tmp_path / "keys")) == 100_000
    assert sum(f.stat().st_size for f in Path(tmp_path, "keys").glob("*.parquet")) < 100_000 * 22
