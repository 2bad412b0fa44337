"""Declared-constraint checks that count violations before a table is written.

Parquet tables do not enforce NOT NULL, keys or text widths, so a job counts
violations per rule instead.  All width and null rules are counted in one pass;
each key rule adds one aggregation on its key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RESULT_COLUMNS = ["rule", "column", "limit", "violations"]


@dataclass(frozen=True)
class Constraints:
    not_null: tuple[str, ...] = ()
    unique_keys: tuple[tuple[str, ...], ...] = ()     # each key is counted as one rule
    max_length: dict[str, int] = field(default_factory=dict)
    key_rule_name: str = "primary_key"
    key_skips_nulls: bool = True


def _rule(rule: str, column: str, limit: int | None, count: Column) -> Column:
    return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column"),
                    F.lit(limit).cast("int").alias("limit"), count.cast("bigint").alias("violations"))


def too_long(col: str, width: int) -> Column:
    """Text longer than ``width`` characters; NULL and '' never violate."""
    return F.length(F.col(col)) > width


def count_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """One row per rule: ``rule, column, limit, violations`` (all rules always present)."""
    per_row: list[tuple[str, str, int | None, Column]] = []
    for c in constraints.not_null:
        per_row.append(("not_null", c, None, F.count_if(F.col(c).isNull())))
    for c, width in constraints.max_length.items():
        per_row.append(("max_length", c, width, F.count_if(F.coalesce(too_long(c, width), F.lit(False)))))
    parts: list[DataFrame] = []
    if per_row:
        counted = df.agg(*[expr.alias(f"v{i}") for i, (_, _, _, expr) in enumerate(per_row)])
        structs = [_rule(rule, c, limit, F.col(f"v{i}")) for i, (rule, c, limit, _) in enumerate(per_row)]
        parts.append(counted.select(F.inline(F.array(*structs))))
    for key in constraints.unique_keys:
        keyed = df
        if constraints.key_skips_nulls:
            for k in key:
                keyed = keyed.filter(F.col(k).isNotNull())
        repeated = (keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
                    .filter(F.col("n") > 1)
                    .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v")))
        parts.append(repeated.select(F.inline(F.array(
            _rule(constraints.key_rule_name, ",".join(key), None, F.col("v"))))))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select(*_RESULT_COLUMNS)


def reasons_array(checks: list[tuple[str, Column]]) -> Column:
    """Sorted distinct names of the checks that hold (NULL checks do not count)."""
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flagged))))
