"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, source_dir)``, works on everything its
predecessor kept and returns documents with the same columns; the last one
returns the places of their tokens in the sequences.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm import line_spread, packing, secrets, simhash, toxicity
from roomledger.llm.jobs import tokenizer_path
from roomledger.session import ensure_checkpoint_dir
from roomledger.sources.tables import table_path

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones doesn't call toxic; NULL and empty texts stay."""
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    score = toxicity.score_column(toxicity.fit(toxicity.labelled_sample(docs, labels)))
    return docs.where(score(F.col("text")) < TOXIC_FROM)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that many sites repeat; NULL and empty texts stay as they are."""
    return _with_columns_of(docs, line_spread.remove_boilerplate(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; texts without words are one group."""
    return simhash.keep_one_of_each_group(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with their credentials replaced; NULL and empty texts have none."""
    return _with_columns_of(docs, secrets.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places of the documents' tokens in sequences of 1024; a NULL or empty text is its end mark alone."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near dedup", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def _with_columns_of(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` and the length of the new texts."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run wrote, wherever Spark keeps it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next reads it, and then removed."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for position, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{position}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if position:
            _remove(spark, f"{folder}/{position - 1}")
    return docs
