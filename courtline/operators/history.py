"""Day-by-day replay of the profile refresh as one Spark job.

Instead of running the refresh once per day, each name's running season
totals are computed for every day it played (a per-name window over at most
one row per game day), the winning name pair per full name is picked per
day, and each day's entry is compared with the entry of the name's previous
game day (or the starting snapshot).  An entry only changes on a day its
name played, so no day x player grid is built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.config import HEADSHOT_URL_TEMPLATE, SEASON_END, SEASON_START
from courtline.functions import fantasy_points, full_name, headshot_url, round1
from courtline.operators.dedup import PLAYER_KEY
from courtline.operators.profiles import COMPARED_FIELDS, dimension_by_name, season_rows


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def profile_history(box: DataFrame, players: DataFrame, start_snapshot: DataFrame,
                    start: dt.datetime = SEASON_START, end: dt.date = SEASON_END,
                    template: str = HEADSHOT_URL_TEMPLATE) -> DataFrame:
    """Rows (snapshot_date, full_name, change_type, values) for each day's added or changed entries."""
    hi = dt.datetime.combine(end, dt.time()) + dt.timedelta(days=1)
    rows = season_rows(box, start).where(F.col("gameDate") < F.lit(hi)).withColumn("fp", fantasy_points())
    daily = rows.groupBy(*PLAYER_KEY, F.to_date("gameDate").alias("day")).agg(
        F.coalesce(F.sum("fp"), F.lit(0.0)).alias("d_fp"), F.count(F.lit(1)).alias("d_games"))
    pairs = daily.join(dimension_by_name(players), list(PLAYER_KEY)).withColumn("full_name", full_name())

    # Days on which any pair of a full name played: the days its entry can change.
    events = pairs.select("full_name", "day").distinct()
    # Every pair of that full name, probed on every event day (1-2 pairs per name).
    pair_ids = pairs.select("full_name", *PLAYER_KEY, "personId", "position").distinct()
    probes = events.join(pair_ids, "full_name")
    # A probe sorts after the same day's games, so it sees that day's totals.
    w_pair = (Window.partitionBy("full_name", *PLAYER_KEY).orderBy("day", "_probe")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    timeline = pairs.select("full_name", *PLAYER_KEY, "personId", "position", "day", "d_fp", "d_games",
                            F.lit(False).alias("_probe")) \
        .unionByName(probes.select("full_name", *PLAYER_KEY, "personId", "position", "day",
                                   F.lit(None).cast("double").alias("d_fp"),
                                   F.lit(None).cast("bigint").alias("d_games"),
                                   F.lit(True).alias("_probe")))
    running = timeline.select(
        "full_name", *PLAYER_KEY, "personId", "position", "day", "_probe",
        F.sum("d_fp").over(w_pair).alias("cum_fp"), F.sum("d_games").over(w_pair).alias("cum_games"))
    # On each event day, the lowest person id among the pairs that have played wins.
    state = (running.where("_probe AND cum_games > 0")
             .groupBy("full_name", "day")
             .agg(F.min(F.struct("personId", "cum_fp", "cum_games", "position")).alias("_w")))
    season_fp = round1(F.col("_w.cum_fp"))
    player_id = F.col("_w.personId").cast("string")
    fresh = state.select(
        "full_name", "day", player_id.alias("player_id"),
        headshot_url(player_id, template).alias("image_url"), season_fp.alias("season_fp"),
        F.col("_w.cum_games").cast("bigint").alias("games_played"),
        round1(season_fp / F.col("_w.cum_games")).alias("avg_fp"),
        F.col("_w.position").alias("fresh_position"))

    start_rows = start_snapshot.select(
        "full_name", F.lit(True).alias("_in_start"),
        *[F.col(c).alias(f"s_{c}") for c in COMPARED_FIELDS])
    j = fresh.join(start_rows, "full_name", "left")
    w_name = Window.partitionBy("full_name").orderBy("day")
    first_fresh_pos = F.first(F.when(_nonempty(F.col("fresh_position")), F.col("fresh_position")),
                              ignorenulls=True).over(w_name.rowsBetween(Window.unboundedPreceding, 0))
    position = F.when(_nonempty(F.col("s_position")), F.col("s_position")) \
        .when(first_fresh_pos.isNotNull(), first_fresh_pos).otherwise(F.col("fresh_position"))
    entries = j.withColumn("position", position)
    prev = {c: F.lag(c).over(w_name) for c in COMPARED_FIELDS}
    first_event = F.lag("day").over(w_name).isNull()
    differs = None
    for c in COMPARED_FIELDS:
        before = F.when(first_event, F.col(f"s_{c}")).otherwise(prev[c])
        d = ~F.col(c).eqNullSafe(before)
        differs = d if differs is None else differs | d
    added = first_event & F.col("_in_start").isNull()
    change = F.when(added, F.lit("added")).when(differs, F.lit("updated"))
    out = entries.withColumn("change_type", change).where(F.col("change_type").isNotNull())
    return out.select(F.col("day").alias("snapshot_date"), "full_name", "change_type", "player_id",
                      "image_url", "season_fp", "games_played", "avg_fp", "position")


def profile_snapshots(changes: DataFrame, start_snapshot: DataFrame, start: dt.datetime = SEASON_START,
                      end: dt.date = SEASON_END) -> DataFrame:
    """The whole profile table as it stood after each day from ``start`` to ``end``.

    ``changes`` is what :func:`profile_history` returns.  An entry holds from the day it changed
    (or from the start) until the day before its name's next change, and is repeated for
    each of these days.  A name has at most one change a day, so its window is bounded by the
    calendar.
    """
    fields = ["full_name", *COMPARED_FIELDS]
    entries = (start_snapshot.select(F.lit(start.date()).alias("since"), F.lit(0).alias("_changed"), *fields)
               .unionByName(changes.select(F.col("snapshot_date").alias("since"), F.lit(1).alias("_changed"), *fields)))
    following = F.lead("since").over(Window.partitionBy("full_name").orderBy("since", "_changed"))
    until = F.coalesce(following, F.lit(end + dt.timedelta(days=1)))
    held = entries.withColumn("until", until).where("since < until")
    return held.select(F.explode(F.sequence("since", F.date_sub("until", 1))).alias("snapshot_date"), *fields)


def profiles_after(changes: DataFrame, start_snapshot: DataFrame) -> DataFrame:
    """The whole profile table as it stood after the last of ``changes``, which :func:`profile_history` returns.

    One entry for each name: its latest change, or else the one in ``start_snapshot``.
    """
    fields = ["full_name", *COMPARED_FIELDS]

    def last(entries: DataFrame, order: str) -> DataFrame:
        following = F.lead(order).over(Window.partitionBy("full_name").orderBy(order))
        return entries.withColumn("_following", following).where("_following IS NULL")

    latest = last(changes, "snapshot_date").select(F.lit(1).alias("_changed"), *fields)
    return last(latest.unionByName(start_snapshot.select(F.lit(0).alias("_changed"), *fields)), "_changed").select(*fields)
