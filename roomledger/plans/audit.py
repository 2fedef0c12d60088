"""Schema audit of the raw exports against their documented column contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomledger.operators.quality.contracts import audit_schema, column_inventory, contract_frame
from roomledger.sources.schemas import RAW_COLUMNS
from roomledger.sources.tables import read_as_is


def schema_contract_audit(spark: SparkSession, tables: dict[str, DataFrame],
                          contract=RAW_COLUMNS) -> DataFrame:
    """Every mismatch between the tables' actual columns and the contract."""
    return audit_schema(column_inventory(spark, tables), contract_frame(spark, contract))


def schema_contract_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the seven raw tables as stored in their files."""
    tables = {t: read_as_is(spark, source_dir, t) for t in RAW_COLUMNS}
    return schema_contract_audit(spark, tables)
