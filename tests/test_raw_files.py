"""Raw exports read like the tables they were made from; later tables use positions that only the roster has."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os

from pyspark.sql import functions as F
from courtline.operators.column_profile import profile_columns
from courtline.plans import profiles, raw_files
from courtline.sources.tables import INJURIES, SCHEMAS, read_csv_table, read_json_array, read_players, read_table, read_teams


def test_headed_csv_with_whole_numbers_as_decimals(spark, small_dir, scratch):
    players = read_players(spark, small_dir)
    players.withColumn("draftYear", F.col("draftYear").cast("double")).write.option("header", True).csv(f"{scratch}/players")
    read = read_csv_table(spark, f"{scratch}/players", "players")
    assert players.where("draftYear IS NOT NULL").count() > 0
    assert read.exceptAll(players).count() == 0 == players.exceptAll(read).count()


def test_teams_from_a_json_array(spark, small_dir, scratch):
    teams = read_teams(spark, small_dir)
    with open(os.path.join(scratch, "teams.json"), "w") as out:
        json.dump([r.asDict() for r in teams.collect()], out, indent=1)
    read = read_json_array(spark, f"{scratch}/teams.json", "teams")
    assert read.exceptAll(teams).count() == 0 < read.count() == teams.count()


# Made-up report lines with everything that a CSV field can hold.
ODD_TEXTS = ['a, b', 'say "knee", he said', '"', 'back\\slash\\', 'C:\\new "x\\"', 'two\nlines', 'old\r\nlines', ' outer blanks  ', 'é漢字', 'NA', 'null', 'NaN', '#1', ',', "'", '\t', None]


def test_any_text_comes_back_unchanged(spark, scratch):
    rows = [(dt.date(2025, 1, 1), f"Made, Up{k}", "X", "Out", text) for k, text in enumerate(ODD_TEXTS)]
    with open(os.path.join(scratch, "injuries.csv"), "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(["REASON", "DATE", "STATUS", "PLAYER", "extra", "TEAM"])
        writer.writerows([reason, day, status, player, "x", team] for day, player, team, status, reason in rows)
        writer.writerow(["", "no date", "", "", "", ""])
    read = read_csv_table(spark, f"{scratch}/injuries.csv", "injuries")
    assert read.schema == spark.createDataFrame([], INJURIES).schema
    assert sorted(map(repr, map(tuple, read.collect()))) == sorted(map(repr, rows + [(None,) * 5]))


def _deliver(spark, small_dir, scratch) -> str:
    """The small tables as single raw files, written without Spark."""
    for name, file in raw_files.RAW_FILES.items():
        rows = [r.asDict() for r in read_table(spark, small_dir, name).collect()]
        with open(os.path.join(scratch, file), "w", newline="", encoding="utf-8") as out:
            if file.endswith(".json"):
                json.dump(rows, out)
            else:
                writer = csv.DictWriter(out, SCHEMAS[name].names)
                writer.writeheader()
                writer.writerows(rows)
    return scratch


def test_loaded_tables_equal_their_originals(spark, small_dir, scratch):
    report = raw_files.load_raw_files(spark, _deliver(spark, small_dir, scratch), f"{scratch}/out").collect()
    again = raw_files.load_raw_files(spark, scratch, f"{scratch}/out").collect()
    assert sorted(report) == sorted(again) and len(report) == sum(len(SCHEMAS[name]) for name in raw_files.RAW_FILES)
    for name in raw_files.RAW_FILES:
        version, = os.listdir(f"{scratch}/out/{name}")  # the second load wrote nothing
        loaded, original = spark.read.parquet(f"{scratch}/out/{name}/{version}/v=000001"), read_table(spark, small_dir, name)
        assert loaded.schema == original.schema and loaded.count() == original.count()
        assert loaded.exceptAll(original).count() == 0


def test_column_totals(spark):
    rows = [(True, "ab", dt.date(1970, 1, 2), 2.5), (False, None, None, 1.0), (None, "é漢字", dt.date(1969, 12, 31), None)]
    table = spark.createDataFrame(rows, "flag boolean, `a.b` string, day date, x double").withColumn("t", F.lit("1970-01-01 00:01:00.5").cast("timestamp_ntz"))
    found = {r["column_name"]: tuple(r)[1:] for r in profile_columns(table).collect()}
    assert found == {"flag": (3, 1, 1.0), "a.b": (3, 1, 5.0), "day": (3, 1, 0.0), "x": (3, 1, 3.5), "t": (3, 0, 181.5)}
    assert [tuple(r) for r in profile_columns(table.select("x").limit(0)).collect()] == [("x", 0, 0, 0.0)]
