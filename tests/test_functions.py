"""Column functions on hand-computed inputs."""

from pyspark.sql import functions as F

from courtline.functions import (
    fantasy_points,
    matchup_message,
    normalize_position,
    played,
    position_from_flags,
    primary_position,
    reorder_name,
    round1,
)


def test_fantasy_points_example(spark):
    df = spark.createDataFrame(
        [(30.0, 10.0, 5.0, 3.0, 11.0, 20.0, 1.0, 2.0, 6.0, 5.0, 3.0),
         (30.0, None, 5.0, 3.0, 11.0, 20.0, 1.0, 2.0, 6.0, 5.0, 3.0)],
        "points double, reboundsTotal double, assists double, turnovers double, fieldGoalsMade double, "
        "fieldGoalsAttempted double, blocks double, steals double, freeThrowsAttempted double, "
        "freeThrowsMade double, threePointersMade double")
    assert [r.fp for r in df.select(fantasy_points().alias("fp")).collect()] == [60.0, None]


def test_round1_halves_to_even(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (0.45,), (20.0,)], "x double")
    assert [r.y for r in df.select(round1("x").alias("y")).collect()] == [0.2, 0.4, 0.4, 20.0]


def test_played_flag(spark):
    df = spark.createDataFrame([(12.0,), (0.0,), (None,)], "numMinutes double")
    assert [r.p for r in df.select(played().alias("p")).collect()] == [True, False, False]


def test_normalize_position(spark):
    df = spark.createDataFrame([("Forward-Guard",), ("center",), ("",), (None,), ("Center-Forward",),
                                ("guard-FORWARD-center",)], "POSITION string")
    got = [r.p for r in df.select(normalize_position("POSITION").alias("p")).collect()]
    assert got == ["G-F", "C", None, None, "F-C", "G-F-C"]


def test_position_from_flags(spark):
    df = spark.createDataFrame([(True, True, False), (None, True, True), (False, False, False),
                                (None, None, None), (True, True, True)],
                               "guard boolean, forward boolean, center boolean")
    got = [r.p for r in df.select(position_from_flags().alias("p")).collect()]
    assert got == ["G-F", "F-C", None, None, "G-F-C"]


def test_primary_position(spark):
    df = spark.createDataFrame([("G-F",), ("",), (None,)], "position string")
    assert [r.p for r in df.select(primary_position().alias("p")).collect()] == ["G", None, None]


def test_reorder_name(spark):
    df = spark.createDataFrame([("Doe, Jan",), ("Doe, Jan ",), ("Jan Doe",), ("Mononym",), ("A, B, C",)],
                               "PLAYER string")
    got = [r.n for r in df.select(reorder_name("PLAYER").alias("n")).collect()]
    assert got == ["Jan Doe", "Jan  Doe", None, None, "B A"]


def test_matchup_message(spark):
    df = spark.createDataFrame([("Kepobas", "G-F", 12.5, 3), ("Kepobas", "C", 7.0, None), ("Kepobas", "F", 0.0, 9)],
                               "team string, position string, oss double, rank int")
    got = [r.m for r in df.select(matchup_message("team", "position", "oss", "rank").alias("m")).collect()]
    assert got == ["Kepobas allow 3ᵗʰ highest FP to G-Fs", "vs. Kepobas", ""]


def test_functions_stay_in_the_jvm(spark):
    df = spark.range(3).select(round1(F.col("id") / 3).alias("x"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
