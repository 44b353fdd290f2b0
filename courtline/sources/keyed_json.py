"""Lookup tables stored as one JSON object keyed by a column.

Each row becomes one member line (``"key": {...}``) in parallel; one task
then streams the ordered lines into the single file the readers expect, so
no step holds the whole table as one value.  Large tables stay Parquet; this
format is for the lookups the reports load whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def member_lines(df: DataFrame, key: str) -> DataFrame:
    """One JSON member per row, ``"key value":{...}``, with the key in ``_k``."""
    values = [c for c in df.columns if c != key]
    one = F.to_json(F.create_map(F.col(key), F.struct(*values)), {"ignoreNullFields": "false"})
    # A one-entry object '{"k":{...}}' minus its outer braces is the member text.
    member = F.expr("substring(_obj, 2, length(_obj) - 2)")
    return (df.where(F.col(key).isNotNull()).select(F.col(key).alias("_k"), one.alias("_obj"))
            .select("_k", member.alias("_m")))


def write_keyed_json(df: DataFrame, key: str, path: str) -> str:
    """Write ``df`` as one JSON object keyed by ``key`` into one text file in folder ``path``.

    ``path`` must not exist yet; nothing is overwritten.
    """
    spark = df.sparkSession
    braces = spark.createDataFrame([(0, "", "{"), (2, "", "}")], "_o int, _k string, _m string")
    lines = member_lines(df, key).select(F.lit(1).alias("_o"), "_k", "_m").unionByName(braces)
    # The one task that writes the file sorts the lines itself, spilling if it must.
    # Id 0 is the opening brace, so id 1 is the first member (no comma).
    ordered = lines.repartition(1).sortWithinPartitions("_o", "_k").withColumn("_i", F.monotonically_increasing_id())
    text = F.when((F.col("_o") != 1) | (F.col("_i") == 1), F.col("_m")).otherwise(
        F.concat(F.lit(","), F.col("_m")))
    ordered.select(text.alias("value")).write.mode("errorifexists").text(path)
    return path


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """The written file as one row with column ``document``."""
    return spark.read.text(path, wholetext=True).select(F.col("value").alias("document"))


def read_keyed_json(spark: SparkSession, path: str, key: str, value_schema: T.StructType) -> DataFrame:
    """Parse a keyed JSON file back into rows: ``key`` plus the fields of ``value_schema``."""
    doc = read_document(spark, path)
    parsed = doc.select(F.explode(F.from_json("document", T.MapType(T.StringType(), value_schema))))
    return parsed.select(F.col("key").alias(key), "value.*")
