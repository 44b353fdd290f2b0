"""Hand-computed cases for the behaviour the jobs must reproduce."""

import datetime as dt

from pyspark.sql import functions as F

import cases as C
from courtline.operators import features as FE
from courtline.operators import matchups as M
from courtline.operators import profiles as P

START = dt.datetime(2025, 1, 1)


def test_season_totals_count_rows_without_minutes(spark):
    rows = [C.box_row(1, 1, "A", "B", C.day(0), points=40.0),
            C.box_row(2, 1, "A", "B", C.day(1), numMinutes=None, points=None),
            C.box_row(3, 1, "A", "B", C.day(2), points=20.0),
            C.box_row(3, 1, "A", "B", C.day(2), points=20.0)]
    got = P.season_totals(C.box(spark, rows), START).collect()
    assert [(r.season_fp, r.games_played, r.avg_fp) for r in got] == [(60.0, 3, 20.0)]


def test_namesakes_resolve_to_lowest_id(spark):
    rows = [C.box_row(1, 7, "A", "B", C.day(0)), C.box_row(1, 3, "A", "B", C.day(0)),
            C.box_row(2, 9, "No", "Match", C.day(1))]
    dim = C.players(spark, [{"personId": 7, "firstName": "A", "lastName": "B", "guard": True},
                            {"personId": 3, "firstName": "A", "lastName": "B", "center": True}])
    box = C.box(spark, rows)
    resolved = P.resolve_players(box, dim, START).collect()
    assert [(r.firstName, r.personId, r.position) for r in resolved] == [("A", 3, "C")]
    unmatched = P.unmatched_players(box, dim, START).collect()
    assert [(r.firstName, r.games) for r in unmatched] == [("No", 1)]


def test_merge_keeps_old_position_and_old_only_entries(spark):
    old = C.profiles(spark, [
        {"full_name": "A B", "player_id": "1", "image_url": "u", "season_fp": 1.0, "games_played": 1,
         "avg_fp": 1.0, "position": "F"},
        {"full_name": "Old Only", "player_id": "2", "image_url": "v", "season_fp": 5.0, "games_played": 2,
         "avg_fp": 2.5, "position": ""}])
    fresh = C.profiles(spark, [
        {"full_name": "A B", "player_id": "1", "image_url": "u", "season_fp": 9.0, "games_played": 3,
         "avg_fp": 3.0, "position": "G"}])
    got = {r.full_name: r for r in P.merge_profiles(old, fresh).collect()}
    assert got["A B"].position == "F" and got["A B"].season_fp == 9.0
    assert got["Old Only"].season_fp == 5.0 and got["Old Only"].position == ""
    again = {r.full_name: r for r in P.merge_profiles(P.merge_profiles(old, fresh), fresh).collect()}
    assert again == got


def test_backfill_is_idempotent(spark):
    profiles = C.profiles(spark, [
        {"full_name": "A B", "player_id": "1", "image_url": "u", "season_fp": 1.0, "games_played": 1,
         "avg_fp": 1.0, "position": ""},
        {"full_name": "C D", "player_id": "2", "image_url": "u", "season_fp": 1.0, "games_played": 1,
         "avg_fp": 1.0, "position": "C"}])
    roster = spark.createDataFrame(
        [(5, "A B", "A", "B", True, "Forward-Guard"), (4, "A B", "A", "B", False, None),
         (6, "C D", "C", "D", True, "Guard")],
        "id bigint, full_name string, first_name string, last_name string, is_active boolean, POSITION string")
    once = P.backfill_positions(profiles, roster)
    twice = P.backfill_positions(once, roster)
    got = {r.full_name: r.position for r in once.collect()}
    # The lowest id (4) has no label, so the empty position stays.
    assert got == {"A B": "", "C D": "C"}
    assert sorted(once.collect()) == sorted(twice.collect())


def test_opponent_strength_example(spark):
    as_of = dt.datetime(2025, 3, 10, 12)
    rows = [C.box_row(1, 1, "Gu", "Ard", C.day(1), opp="X", points=10.0),
            C.box_row(1, 2, "Sw", "Ing", C.day(1), opp="X", points=20.0),
            C.box_row(2, 3, "Ce", "Nter", C.day(2), opp="Y", points=8.0)]
    profiles = C.profiles(spark, [
        {"full_name": "Gu Ard", "position": "G"}, {"full_name": "Sw Ing", "position": "G-F"},
        {"full_name": "Ce Nter", "position": "C"}])
    got = {(r.opponentteamName, r.position): r.avg_fp_allowed
           for r in M.opponent_strength(C.box(spark, rows), profiles, as_of).collect()}
    assert got == {("X", "G"): 15.0, ("X", "F"): 20.0, ("X", "C"): 0.0,
                   ("Y", "G"): 0.0, ("Y", "F"): 0.0, ("Y", "C"): 8.0}


def _injury_case(spark):
    as_of = dt.datetime(2025, 3, 20, 12)
    # An invented team X: guard Q played 30 and 20 minutes, then sits on day 5 (listed Out twice);
    # teammates P (guard) and K (center) play that day against Y.
    rows = [C.box_row(10, 1, "Q", "Guard", C.day(1), numMinutes=30.0),
            C.box_row(11, 1, "Q", "Guard", C.day(3), numMinutes=20.0)]
    for g, d in ((10, 1), (11, 3), (12, 5)):
        rows.append(C.box_row(g, 2, "P", "Guard", C.day(d)))
        rows.append(C.box_row(g, 3, "K", "Center", C.day(d)))
    profiles = C.profiles(spark, [{"full_name": "Q Guard", "position": "G"},
                                  {"full_name": "P Guard", "position": "G"},
                                  {"full_name": "K Center", "position": "C"}])
    report = C.injuries(spark, [{"DATE": C.day(5).date(), "PLAYER": "Guard, Q", "TEAM": "X", "STATUS": "Out"},
                                {"DATE": C.day(5).date(), "PLAYER": "Guard, Q", "TEAM": "X", "STATUS": "Out",
                                 "REASON": "Ankle"}])
    return C.box(spark, rows), profiles, report, as_of


def test_injury_impact_as_of(spark):
    box, profiles, report, as_of = _injury_case(spark)
    got = FE.training_features_with_injuries(box, profiles, report, "as_of", as_of)
    on_day5 = {r.firstName: r.bfi for r in got.where(F.col("gameId") == 12).collect()}
    assert on_day5 == {"P": 25.0, "K": 0.0}


def test_injury_impact_exact_and_zero(spark):
    box, profiles, report, as_of = _injury_case(spark)
    for mode in ("exact", "zero"):
        got = FE.training_features_with_injuries(box, profiles, report, mode, as_of)
        assert {r.bfi for r in got.collect()} == {0.0}
