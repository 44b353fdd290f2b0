"""Loading a season from raw files as they are delivered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.column_profile import profile_columns
from courtline.session import dataset_dir
from courtline.sources import store
from courtline.sources.tables import read_csv_table, read_json_array

#: The files of a delivery and the table that each is loaded into.
RAW_FILES = {
    "box_scores": "box_scores.csv",
    "players": "players.csv",
    "schedule": "schedule.csv",
    "injuries": "injuries.csv",
    "teams": "teams.json",
}


def load_raw_files(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the files of ``raw_dir`` into typed tables and report on every loaded column.

    CSV files have a header line, a ``.json`` file is one array of objects, and either may be a
    folder of such files.  Each table is committed below ``out_dir``, in a folder named for its file version; a
    delivery that was loaded before is not written again, even if its load stopped halfway.  The
    report has one row for each table and column: ``(table_name, column_name, rows, nulls,
    total)``, see :func:`courtline.operators.column_profile.profile_columns`.
    """
    out_dir = out_dir or dataset_dir(spark, raw_dir, "loaded")
    reports = []
    for name, file in RAW_FILES.items():
        path = f"{raw_dir.rstrip('/')}/{file}"
        read = read_json_array if file.endswith(".json") else read_csv_table
        loaded = store.stored(spark, f"{out_dir}/{name}/{store.fingerprint(spark, [path])}", lambda: read(spark, path, name))
        reports.append(profile_columns(loaded).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
