"""Refreshes write versions only for changes, and make up for reports that a stopped run left out."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cases import copy_tables
from courtline.operators.profiles import profile_changes
from courtline.operators.windows import rank_in_groups
from courtline.plans import profiles
from courtline.plans.inputs import Inputs
from courtline.sources import keyed_json, store


def test_nothing_is_written_when_nothing_changed(spark, small_dir, scratch):
    data_dir = copy_tables(small_dir, scratch, "profile_cache")
    profiles.refreshed_profiles(spark, small_dir).write.parquet(f"{data_dir}/profile_cache.parquet")
    rows = profiles.player_profiles_refresh(spark, data_dir, table_dir=f"{scratch}/profiles")
    assert rows.count() > 0 == profile_changes(rows, profiles.refreshed_profiles(spark, small_dir)).count()
    assert not os.path.exists(f"{scratch}/profiles")


def test_reports_of_a_stopped_refresh_are_written_later(spark, small_dir, scratch):
    table_dir, t = f"{scratch}/profiles", Inputs(spark, small_dir)
    # As after a stop: the snapshot is committed, its reports are not.
    assert profiles.publish_snapshot(profiles.refreshed_profiles(spark, small_dir), t.profile_cache, table_dir)[1]
    current = profiles.player_profiles_refresh(spark, small_dir, table_dir=table_dir)
    assert store.committed_versions(spark, table_dir) == [1] == store.committed_versions(spark, f"{table_dir}_unmatched")
    changes = store.read_latest(spark, f"{table_dir}_changes")
    assert changes.count() == profile_changes(current, t.profile_cache).count() > 0


def test_ranks_in_groups_over_many_tasks(spark):
    rows = spark.range(1000).select((F.col("id") % 3).cast("string").alias("g"), (F.col("id") * 7 % 1000).alias("v")).repartition(8)
    ranks = rank_in_groups(rows, "g", [F.col("v").desc()]).collect()
    for group in "012":
        own = sorted((r for r in ranks if r["g"] == group), key=lambda r: -r["v"])
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))


def test_keyed_json_members_are_in_order(spark, scratch):
    rows = spark.range(2000).select(F.format_string("name %04d", "id").alias("k"), "id").repartition(16)
    text = keyed_json.read_document(spark, keyed_json.write_keyed_json(rows, "k", f"{scratch}/out")).first()[0].splitlines()
    assert text[0] == "{" and text[-1] == "}" and [line.lstrip(",")[1:10] for line in text[1:-1]] == [f"name {k:04d}" for k in range(2000)]


def test_partitions_get_one_file_each(spark, scratch):
    path = store.commit_version(spark.range(500).withColumn("p", F.col("id") % 5).repartition(8), f"{scratch}/table", partition_by=["p"])
    assert [len([f for f in os.listdir(f"{path}/p={p}") if f.endswith(".parquet")]) for p in range(5)] == [1] * 5
