"""Boosted trees: several models in the same passes, and what each of them learns from."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.operators import boosting
from courtline.operators import model as MO
from courtline.operators.boosting import BoostedTrees


@pytest.fixture(scope="module")
def rows(spark):
    x = F.floor(F.col("id") / 2) % 40  # both halves have every value
    return spark.range(0, 4000, 1, 3).select(
        x.cast("double").alias("x"), F.lit(1.0).alias("same"), (F.col("id") % 2).cast("int").alias("half"),
        F.when(x < 17, 3.0).otherwise(F.when(F.col("id") % 2 == 0, 10.0).otherwise(20.0)).alias("fp"))


def _means(model, rows):
    return {tuple(r) for r in model.predict(rows, "p").select(F.col("x") < 17, F.round("p", 3)).distinct().collect()}


def test_each_model_learns_from_its_own_parts(spark, rows):
    even, odd, both = MO.fit_parts(rows, "half", [{0}, {1}, {0, 1}], [("same", "x")])
    assert _means(even, rows) == {(True, 3.0), (False, 10.0)}
    assert _means(odd, rows) == {(True, 3.0), (False, 20.0)}
    assert _means(both, rows) == {(True, 3.0), (False, 15.0)}


def test_models_fitted_together_share_passes(spark, rows):
    """The number of Spark jobs must not grow with the number of models."""
    def jobs(parts):
        group = f"fit {len(parts)}"
        spark.sparkContext.setJobGroup(group, group)
        MO.fit_parts(rows, "half", parts, [("x",)], params={"maxIter": 3})
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs([{0}]) == jobs([{0}, {1}, {0, 1}, {0}, {1}, {0, 1}])


def test_saved_model_scores_alike_and_small_nodes_stay_whole(spark, rows, tmp_path):
    few = rows.where("x < 2").limit(30)  # no split leaves 20 rows on both sides
    model = MO.fit(few, ["x"], params={"maxIter": 2})
    assert model.predict(few, "p").select("p").distinct().count() == 1
    model = MO.fit(rows, ["x"])
    model.save(spark, f"{tmp_path}/model")
    again = BoostedTrees.load(spark, f"{tmp_path}/model")
    assert again.predict(model.predict(rows, "a"), "b").where("a != b").count() == 0


def test_no_rows_to_learn_from(rows):
    with pytest.raises(ValueError):
        MO.fit_parts(rows, "half", [{0}, {7}], [("x",)])


def test_only_the_smaller_child_is_added_up():
    """Nine of ten rows go left: a pass below the root must count the others only, and the rest must follow."""
    rng = np.random.default_rng(5)
    bins = np.stack([rng.permutation(np.repeat([3, 9], [900, 100])), rng.integers(0, 40, 1000)]).astype(np.uint8)
    labels = np.where(bins[0] > 3, 50, 1).astype(np.float32)
    block, members = (0, bins, labels, np.zeros((1, 1000), np.float32)), [([0, 1], frozenset([0]))]
    root = next(boosting._sums([block], members, [[]], np.zeros((1, 1), bool), True))
    feature, border, _, right = boosting._best_splits(root[0], [0, 1], 20)
    added = next(boosting._sums([block], members, [[(feature, border)]], right[None], True))
    assert added[0, 0, 0].sum() == 100
    both = boosting._with_siblings(added, root, right[None])[0].reshape(2, 2, 2, boosting.BINS)
    for node, own in enumerate([bins[0] == 3, bins[0] == 9]):
        for f in (0, 1):
            assert np.array_equal(both[f, 0, node], np.bincount(bins[f, own], minlength=boosting.BINS))
            assert np.allclose(both[f, 1, node], np.bincount(bins[f, own], labels[own], boosting.BINS))


@pytest.mark.parametrize("depth", [1, 3, 5, 7])
def test_rows_reach_the_nodes_of_a_plain_walk(depth):
    rng = np.random.default_rng(depth)
    levels = [(rng.integers(0, 3, 1 << d), rng.integers(0, 256, 1 << d)) for d in range(depth)]
    bins = rng.integers(0, 256, (3, 500))
    expected = []
    for row in bins.T:
        node = 0
        for feature, border in levels:
            node = 2 * node + int(row[feature[node]] > border[node])
        expected.append(node)
    assert boosting._nodes(levels, bins).tolist() == expected
