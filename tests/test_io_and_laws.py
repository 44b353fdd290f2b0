"""Round trips, ingest laws, the replay against a day-by-day refresh, sketches and plans."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from oracle import compare
from courtline.operators import history as H
from courtline.operators import profiles as P
from courtline.operators import sketches as SK
from courtline.operators.dedup import distinct_games
from courtline.operators.validation import split_valid
from courtline.plans import ingest, profiles, reports
from courtline.sources import keyed_json
from courtline.sources.tables import BOX_SCORE_COLUMNS, PROFILES, read_table


def test_keyed_json_round_trip(spark, small_dir, scratch):
    fresh = profiles.refreshed_profiles(spark, small_dir)
    doc = profiles.profile_lookup_export(spark, small_dir, path=f"{scratch}/doc")
    parsed = json.loads(doc.first()["document"])
    assert len(parsed) == fresh.count()
    back = keyed_json.read_keyed_json(spark, f"{scratch}/doc", "full_name",
                                      PROFILES.fromJson({"type": "struct", "fields": PROFILES.jsonValue()["fields"][1:]}))
    assert compare(back, fresh.toPandas()) == []


def test_ingest_and_quarantine_partition_the_input(spark, small_dir, scratch):
    clean = ingest.box_score_ingest(spark, small_dir, out_dir=scratch)
    bad = ingest.box_score_quarantine(spark, small_dir, out_dir=scratch)
    raw = read_table(spark, small_dir, "box_scores").distinct()
    both = clean.drop("game_month").unionByName(bad.drop("reason"))
    assert both.count() == raw.count() and both.exceptAll(raw).count() == 0
    # A second run finds the committed version and returns the same table.
    assert compare(ingest.box_score_ingest(spark, small_dir, out_dir=scratch), clean.toPandas()) == []


def test_profile_refresh_is_idempotent(spark, small_dir, scratch):
    box = read_table(spark, small_dir, "box_scores")
    players = read_table(spark, small_dir, "players")
    once = profiles.refreshed_profiles(spark, small_dir)
    again = P.refresh_profiles(box, players, once)
    assert P.profile_changes(again, once).count() == 0
    first = profiles.player_profiles_refresh(spark, small_dir, table_dir=f"{scratch}/p")
    second = profiles.player_profiles_refresh(spark, small_dir, table_dir=f"{scratch}/p")
    assert compare(second, first.toPandas()) == []


def test_replay_matches_day_by_day_refresh(spark, small_dir):
    box = read_table(spark, small_dir, "box_scores")
    players = read_table(spark, small_dir, "players")
    cache = read_table(spark, small_dir, "profile_cache")
    start, end = dt.datetime(2024, 10, 22), dt.date(2024, 10, 27)
    replay = H.profile_history(box, players, cache, start, end).cache()
    snapshot = cache
    for i in range((end - start.date()).days + 1):
        d = start.date() + dt.timedelta(days=i)
        upto = box.where(F.to_date("gameDate") <= F.lit(d))
        new = P.refresh_profiles(upto, players, snapshot, start)
        expected = P.profile_changes(new, snapshot).drop("player_id").toPandas()
        got = replay.where(F.col("snapshot_date") == F.lit(d)).select(*expected.columns)
        assert compare(got, expected) == [], d
        snapshot = new.checkpoint()
    full = P.refresh_profiles(box.where(F.to_date("gameDate") <= F.lit(end)), players, cache, start)
    assert P.profile_changes(full, snapshot).count() == 0


def test_approx_distinct_within_bound(spark, small_dir):
    box = read_table(spark, small_dir, "box_scores")
    exact = {r[0]: r[1] for r in box.groupBy("playerteamName").agg(F.countDistinct("personId")).collect()}
    for r in reports.approx_distinct_players_by_team(spark, small_dir).collect():
        assert abs(r["approx_players"] - exact[r["playerteamName"]]) <= 0.05 * exact[r["playerteamName"]]


def test_approx_quantiles_within_rank_bound(spark):
    df = spark.range(0, 20000).select((F.col("id") % 3).cast("string").alias("g"),
                                      ((F.col("id") * 7919) % 20000).cast("double").alias("fp"))
    for r in SK.approx_quantiles_by(df, "g", "fp").collect():
        n = r["n_rows"]
        values = sorted(x[0] for x in df.where(F.col("g") == r["g"]).select("fp").collect())
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            rank = values.index(r[name])
            assert abs(rank - q * n) <= 0.01 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_no_python_or_cartesian_products(spark, small_dir):
    from courtline.operators import features as FE
    from courtline.operators import matchups as M
    from courtline.operators.history import profile_history

    box = read_table(spark, small_dir, "box_scores")
    players = read_table(spark, small_dir, "players")
    cache = read_table(spark, small_dir, "profile_cache")
    injuries = read_table(spark, small_dir, "injuries")
    prof = profiles.refreshed_profiles(spark, small_dir)
    frames = [
        reports.recent_form(spark, small_dir), reports.daily_top_performers(spark, small_dir),
        profiles.game_log_with_profile(spark, small_dir), reports.hot_players(spark, small_dir),
        reports.leader_history(spark, small_dir), reports.fp_consistency(spark, small_dir),
        P.refresh_profiles(box, players, cache), P.namesakes(box, players), P.distinct_players(box),
        FE.rolling_form(box, dt.datetime(2024, 10, 22)), M.strength_history(box, prof),
        FE.training_features_with_injuries(box, prof, injuries, "as_of"),
        FE.training_features_with_injuries(box, prof, injuries, "exact"),
        profile_history(box, players, cache),
    ]
    for df in frames:
        plan = _plan(df)
        for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoop"):
            assert bad not in plan, bad


def test_box_scan_prunes_columns_and_pushes_date_filter(spark, small_dir):
    df = reports.recent_form(spark, small_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(gameDate), GreaterThanOrEqual(gameDate" in plan
    scan = [line for line in plan.splitlines() if "box_scores" in line][0]
    assert "plusMinusPoints" not in scan


def test_repartitioning_changes_nothing(spark, small_dir):
    box = read_table(spark, small_dir, "box_scores")
    a = P.season_totals(box).toPandas()
    b = P.season_totals(box.repartition(13, "personId"))
    assert compare(b, a) == []
    assert set(BOX_SCORE_COLUMNS) <= set(distinct_games(box).columns)


def test_store_keeps_stopped_attempts_and_commits_once(spark, scratch):
    from courtline.sources import store

    table = f"{scratch}/t"
    spark.range(2).write.parquet(f"{table}/v=000001")  # a stopped attempt: no marker
    assert store.committed_versions(spark, table) == []
    first = store.commit_version(spark.range(3), table, 1)
    again = store.commit_version(spark.range(5), table, 1)
    assert first.rsplit("/", 1)[-1] == again.rsplit("/", 1)[-1] != "v=000001"
    assert store.exists(spark, f"{table}/v=000001")
    assert store.read_latest(spark, table).count() == 3


def test_valid_rows_of_a_month_lie_together(spark, data_root):
    """The shuffle that finds exact repeats also gathers the months, so writing them needs no second one."""
    box = read_table(spark, os.path.join(data_root, "sf0.01"), "box_scores")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        valid, _ = split_valid(box)
        pieces = valid.select("game_month", F.spark_partition_id().alias("task")).distinct().collect()
    finally:
        spark.conf.set(key, before)
    months, tasks = ({p[i] for p in pieces} for i in (0, 1))
    assert len(tasks) > 1 and len(pieces) < len(months) + len(tasks)
