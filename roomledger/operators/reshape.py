"""Reshaping operators: pivot, unpivot, union by name, column selection, NULL cleanup."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomledger.functions.cleaning import empty_to_null


def pivot(df: DataFrame, group_by: Sequence[str], column: str, values: Sequence,
          agg: str = "sum", cmp: str = "=", prefix: str = "", suffix: str = "",
          then_value=1, else_value=0, aliases: Sequence[str] | None = None,
          distinct: bool = False) -> DataFrame:
    """One conditional aggregate column per listed value.

    Rows that do not match contribute ``else_value``, so a group without a
    value gets ``else_value`` aggregated (0 for counts), never NULL.
    """
    fn = {"sum": F.sum, "max": F.max, "min": F.min, "avg": F.avg, "count": F.count}[agg]
    cols = []
    for i, v in enumerate(values):
        cond = F.expr(f"`{column}` {cmp} {_sql_literal(v)}")
        expr = F.when(cond, F.lit(then_value)).otherwise(F.lit(else_value))
        if distinct:
            expr = F.count_distinct(expr) if agg == "count" else fn(expr)
        else:
            expr = fn(expr)
        name = aliases[i] if aliases else f"{prefix}{v}{suffix}"
        cols.append(expr.alias(name))
    return df.groupBy(*group_by).agg(*cols)


def _sql_literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(v)


def unpivot(df: DataFrame, exclude: Sequence[str], remove: Sequence[str] = (),
            field_name: str = "field_name", value_name: str = "value",
            cast_to: str = "string") -> DataFrame:
    """Columns to (name, value) rows, keeping NULL values.

    ``exclude`` lists the id columns kept on every row; ``remove`` lists
    columns dropped entirely.  Values are cast to ``cast_to`` first.
    """
    value_cols = [c for c in df.columns if c not in set(exclude) | set(remove)]
    casted = df.select(*exclude, *[F.col(c).cast(cast_to).alias(c) for c in value_cols])
    return casted.unpivot(list(exclude), value_cols, field_name, value_name)


def union_relations(relations: Mapping[str, DataFrame], column_override: Mapping[str, str] | None = None,
                    include: Sequence[str] = (), exclude: Sequence[str] = (),
                    source_column_name: str = "source_relation") -> DataFrame:
    """``UNION ALL`` by column name, NULL-filling missing columns and tagging the source.

    Columns appear in first-seen order; a column keeps its first-seen type
    unless ``column_override`` names another.  ``include``/``exclude`` ignore
    case and cannot be combined.
    """
    if include and exclude:
        raise ValueError("include and exclude cannot be combined")
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for df in relations.values():
        for f in df.schema.fields:
            key = f.name.lower()
            if (inc and key not in inc) or key in exc:
                continue
            if key not in types:
                order.append(f.name)
                types[key] = f.dataType
    overrides = {k.lower(): v for k, v in (column_override or {}).items()}
    out = None
    for name, df in relations.items():
        present = {f.name.lower(): f.name for f in df.schema.fields}
        cols = []
        for col_name in order:
            key = col_name.lower()
            target = overrides.get(key) or types[key]
            if key in present:
                cols.append(F.col(f"`{present[key]}`").cast(target).alias(col_name))
            else:
                cols.append(F.lit(None).cast(target).alias(col_name))
        cols.append(F.lit(name).alias(source_column_name))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def star(df: DataFrame, except_: Sequence[str] = (), prefix: str = "", suffix: str = "",
         relation_alias: str | None = None) -> list[Column]:
    """All columns but ``except_`` (case-insensitive), optionally renamed."""
    skip = {c.lower() for c in except_}
    src = (lambda c: F.col(f"{relation_alias}.`{c}`")) if relation_alias else (lambda c: F.col(f"`{c}`"))
    return [src(c).alias(f"{prefix}{c}{suffix}") for c in df.columns if c.lower() not in skip]


def nullcheck_table(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Empty strings become NULL in string columns; other columns are unchanged."""
    chosen = set(columns) if columns is not None else None
    cols = []
    for f in df.schema.fields:
        is_text = isinstance(f.dataType, T.StringType)
        if is_text and (chosen is None or f.name in chosen):
            cols.append(empty_to_null(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)
