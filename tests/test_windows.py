"""The two-level lagged means equal plain per-player windows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtline.operators.windows import lagged_means, last_n

SCHEMA = "firstName string, lastName string, gameDate timestamp_ntz, gameId bigint, personId bigint, fp double, numMinutes double"
ORDER = ("gameDate", "gameId", "personId")


def _naive(df):
    w = Window.partitionBy("firstName", "lastName").orderBy(*ORDER)
    return df.select(
        "gameId", "personId",
        F.avg("fp").over(w.rowsBetween(-5, -1)).alias("recent"),
        F.avg("fp").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("season"),
        F.avg("numMinutes").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("minutes"),
        F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))


def _fast(df):
    out = lagged_means(df, ("firstName", "lastName"), ORDER, rolling={"recent": ("fp", 5)},
                       expanding={"season": "fp", "minutes": "numMinutes"}, count_col="before")
    return out.select("gameId", "personId", "recent", "season", "minutes", "before")


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9 * max(1, abs(b)))


def test_hand_computed_series(spark):
    values = [10.0, 20.0, None, 40.0, 50.0, 60.0, 70.0]
    rows = [("A", "B", dt.datetime(2025, 1, 1 + i, 19), 100 + i, 1, v, 20.0) for i, v in enumerate(values)]
    got = {r.gameId: r for r in _fast(spark.createDataFrame(rows, SCHEMA)).collect()}
    recent = [got[100 + i].recent for i in range(7)]
    assert recent[0] is None
    assert recent[1:4] == [10.0, 15.0, 15.0]
    assert abs(recent[4] - 70 / 3) < 1e-12 and recent[5:] == [30.0, 42.5]
    assert got[106].season == 36.0


row = st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 6), st.sampled_from([19, 20]),
                st.integers(1, 4), st.integers(1, 3),
                st.one_of(st.none(), st.integers(-5, 60).map(float)), st.floats(0, 48).map(lambda x: round(x, 2)))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40, unique_by=lambda r: (r[1], r[2], r[3], r[4])))
def test_matches_plain_windows(spark, rows):
    # Several rows of one name can share a tip-off time (namesakes); game and person ids break ties.
    data = [(first, "L", dt.datetime(2025, 1, 1 + d, h), g * 10 + d, p, fp, m)
            for first, d, h, g, p, fp, m in rows]
    df = spark.createDataFrame(data, SCHEMA).repartition(3)
    naive = {(r.gameId, r.personId, r.before): r for r in _naive(df).collect()}
    fast = {(r.gameId, r.personId, r.before): r for r in _fast(df).collect()}
    assert naive.keys() == fast.keys()
    for k, a in naive.items():
        b = fast[k]
        assert _close(b.recent, a.recent) and _close(b.season, a.season) and _close(b.minutes, a.minutes)


def test_last_n_keeps_latest_rows(spark):
    rows = [("A", "B", dt.datetime(2025, 1, d, 19), d, 1, float(d), 1.0) for d in range(1, 10)]
    got = last_n(spark.createDataFrame(rows, SCHEMA), ("firstName", "lastName"), ORDER, 5)
    assert sorted(r.gameId for r in got.collect()) == [5, 6, 7, 8, 9]


def test_last_n_is_a_group_limit_before_the_shuffle(spark):
    rows = [("A", "B", dt.datetime(2025, 1, 1 + d % 20, 19), d, 1, 1.0, 1.0) for d in range(200)]
    got = last_n(spark.createDataFrame(rows, SCHEMA), ("firstName", "lastName"), ORDER, 5)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
