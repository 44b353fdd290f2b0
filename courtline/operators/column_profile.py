"""A one-pass profile of every column of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def measure(name: str, kind: T.DataType) -> Column:
    """What a value adds to its column's total.

    A number counts itself, a text its characters, true 1 and false 0, a date or
    timestamp its seconds since 1970.
    """
    value = F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        return F.length(value)
    if isinstance(kind, T.BooleanType):
        return value.cast("int")
    if isinstance(kind, (T.DateType, T.TimestampNTZType)):
        return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, CAST(`{name}` AS TIMESTAMP_NTZ))") / 1e6
    return value


def profile_columns(table: DataFrame) -> DataFrame:
    """``(column_name, rows, nulls, total)`` for each column; see :func:`measure` for the totals.

    All columns are aggregated in one scan, whose single row is then turned into one row
    for each column.  Totals let two loads be compared at a glance; without values they are 0.
    """
    fields = table.schema.fields
    totals = table.agg(F.count(F.lit(1)).alias("rows"), *[c for k, f in enumerate(fields) for c in (
        F.count(F.col(f"`{f.name}`")).alias(f"n{k}"), F.coalesce(F.sum(measure(f.name, f.dataType).cast("double")), F.lit(0.0)).alias(f"t{k}"))])
    return totals.select("rows", F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), (F.col("rows") - F.col(f"n{k}")).alias("nulls"), F.col(f"t{k}").alias("total")) for k, f in enumerate(fields)
    ]))).select("column_name", "rows", "nulls", "total")
