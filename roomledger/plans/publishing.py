"""Publishing staged tables: rows that pass every declared check, and the rest with its reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators.quality.report import Check
from roomledger.plans.model_checks import silver_checks
from roomledger.plans.staging import staged_tables
from roomledger.session import table_location
from roomledger.sources.sinks import materialize, read_table, write_counted

#: Staged tables, parents first, with the parent that each one's relationship points to.
PARENTS = {"stg_hosts": None, "stg_listings": "stg_hosts", "stg_reviews": "stg_listings"}
BROKEN_CHECKS = "broken_checks"


def check_label(check: Check) -> str:
    """A check's name in the list of those that a row breaks, like ``price not_null``."""
    return f"{check.column_name} {check.check_name}"


def mark_broken_checks(model: DataFrame, checks: Sequence[Check], parent: DataFrame | None = None) -> DataFrame:
    """``model`` with the names of all checks that each row breaks, in one pass over it.

    Relationships look for their key in ``parent``; a NULL key needs no parent.
    Uniqueness concerns several rows and is not part of this.
    """
    broken = [F.when(c.broken, F.lit(check_label(c))) for c in checks if c.broken is not None]
    marked = model
    for number, check in enumerate(c for c in checks if c.parent_field):
        key, found = f"__parent_{number}", f"__found_{number}"
        keys = parent.select(F.col(check.parent_field).alias(key), F.lit(True).alias(found)).distinct()
        marked = marked.join(keys, F.col(check.column_name) == F.col(key), "left")
        broken.append(F.when(F.col(check.column_name).isNotNull() & F.col(found).isNull(), F.lit(check_label(check))))
    return marked.select(*model.columns, F.array_compact(F.array(*broken)).alias(BROKEN_CHECKS))


def publish_checked(staged: dict[str, DataFrame], target_dir: str) -> list[tuple[str, int, int, int]]:
    """Write each staged table's passing rows and its quarantined ones under ``target_dir``.

    Parents are the published rows only, so quarantine spreads from a host to
    its listings and on to their reviews, and checking the published tables
    again finds nothing.  Returns the rows staged, published and quarantined.
    """
    counts = []
    declared = silver_checks(staged)
    for name, parent in PARENTS.items():
        published = f"{target_dir}/{name}"
        marked = materialize(mark_broken_checks(
            staged[name], [c for c in declared if c.model_name == name],
            None if parent is None else read_table(staged[name].sparkSession, f"{target_dir}/{parent}")))
        passes = F.size(BROKEN_CHECKS) == 0
        good = write_counted(marked.where(passes).drop(BROKEN_CHECKS), published)
        bad = write_counted(marked.where(~passes), f"{target_dir}/quarantined_{name}")
        counts.append((name, good + bad, good, bad))
    return counts


def publish_checked_staging_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staged tables of ``source_dir``; one row of counts for each."""
    counts = publish_checked(staged_tables(spark, source_dir), table_location(spark, source_dir, "published"))
    return spark.createDataFrame(
        counts, "model_name string, rows_staged bigint, rows_published bigint, rows_quarantined bigint")
