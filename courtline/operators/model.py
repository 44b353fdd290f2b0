"""The next-game fantasy-points model: folds, fitting, scoring and metrics.

The model is an ensemble of gradient-boosted regression trees.  All models that
a job needs, such as those of its folds, are grown together.  Row positions for folds and time splits come from a
distributed row index: a range-partitioned sort, per-partition counts and
running offsets over the (small) partition table.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.config import FEATURE_COLUMNS, LABEL_COLUMN
from courtline.operators.boosting import BoostedTrees, Member, fit_all
from courtline.operators.windows import with_row_index

# Gradient-boosting settings.  Every tree uses all rows and nothing is drawn at random, so refits agree whatever the seed.
GBT_PARAMS = {
    "maxIter": 100,
    "stepSize": 0.1,
    "maxDepth": 5,
    "minInstancesPerNode": 20,
    "maxBins": 255,
    "subsamplingRate": 1.0,
    "seed": 42,
}
MODEL_TYPE = "gradient_boosted_trees"
PREDICTION = "predicted_fp"
# Row order of the cross-validation folds and of the time splits.
FOLD_ORDER = ("firstName", "lastName", "gameDate", "gameId", "personId")
TIME_ORDER = ("gameDate", "firstName", "lastName", "gameId", "personId")


def fit(train: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, label: str = LABEL_COLUMN,
        params: dict | None = None) -> BoostedTrees:
    return fit_parts(train.withColumn("_part", F.lit(0)), "_part", [{0}], [features], label, params)[0]


def fit_parts(rows: DataFrame, part: str, parts: Sequence[set[int]], features: Sequence[Sequence[str]] = (FEATURE_COLUMNS,),
              label: str = LABEL_COLUMN, params: dict | None = None) -> list[BoostedTrees]:
    """One model for each set of columns and, within it, each set of values of ``part`` to learn from."""
    members = [Member(tuple(columns), frozenset(own)) for columns in features for own in parts]
    return fit_all(rows, members, label, part, {**GBT_PARAMS, **(params or {})})


def predict(model: BoostedTrees, df: DataFrame) -> DataFrame:
    """Rows of ``df`` with ``predicted_fp``."""
    return model.predict(df, PREDICTION)


def fold_of(row: F.Column, n: int, k: int) -> F.Column:
    """1-based contiguous fold of a 0-based row; the first ``n % k`` folds are one larger."""
    q, r = divmod(n, k)
    big = r * (q + 1)
    if q == 0:
        return (row + 1).cast("int")
    return F.when(row < big, (row / (q + 1)).cast("int") + 1).otherwise(
        (F.lit(r) + ((row - big) / q).cast("int") + 1)).cast("int")


def regression_metrics(scored: DataFrame, label: str = LABEL_COLUMN, pred: str = PREDICTION) -> DataFrame:
    """One row: n, r2 (1 - SSE / SST around the rows' own mean), mae, mse."""
    err = F.col(label) - F.col(pred)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("_sse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))
    return agg.select(F.col("n").cast("bigint"), r2.alias("r2"), "mae", "mse")


def held_out_metrics(rows: DataFrame, part: str, models: dict[int, BoostedTrees]) -> dict[int, dict]:
    """Metrics of each model on the rows whose ``part`` is its key."""
    def one(key: int) -> dict:
        m = regression_metrics(predict(models[key], rows.where(F.col(part) == key))).first()
        return {"n_test": m["n"], "r2": m["r2"], "mae": m["mae"], "mse": m["mse"]}

    with ThreadPoolExecutor(max_workers=max(1, len(models))) as pool:
        return dict(zip(models, pool.map(one, models)))


def cross_validate(indexed: DataFrame, n: int, k: int = 5, params: dict | None = None,
                   features: Sequence[Sequence[str]] = (FEATURE_COLUMNS,), final: bool = False) -> list[tuple[list[dict], BoostedTrees | None]]:
    """For each set of columns, the metrics of each contiguous fold, predicted by a model fitted on the others.

    ``indexed`` carries ``_row`` in fold order.  With ``final``, a model fitted on all rows comes with them.
    """
    folded = indexed.withColumn("_fold", fold_of(F.col("_row"), n, k))
    folds = range(1, k + 1)
    parts = [set(folds) - {fold} for fold in folds] + ([set(folds)] if final else [])
    models = fit_parts(folded, "_fold", parts, features, params=params)
    out = []
    for start in range(0, len(models), len(parts)):
        own = models[start:start + len(parts)]
        metrics = held_out_metrics(folded, "_fold", dict(zip(folds, own)))
        out.append(([{"fold": fold, **m} for fold, m in metrics.items()], own[k] if final else None))
    return out


def summarize_folds(folds: list[dict]) -> dict:
    """Mean R², MAE and MSE over folds and the population deviation of R²."""
    k = len(folds)
    r2 = [f["r2"] for f in folds]
    mean = sum(r2) / k
    return {
        "cv_r2_mean": mean,
        "cv_r2_std": (sum((x - mean) ** 2 for x in r2) / k) ** 0.5,
        "cv_mae_mean": sum(f["mae"] for f in folds) / k,
        "cv_mse_mean": sum(f["mse"] for f in folds) / k,
    }


def time_split_bounds(n: int, splits: int = 5) -> list[tuple[int, int]]:
    """(test start, test end) row positions of each expanding split; the test size is n // (splits + 1)."""
    t = n // (splits + 1)
    return [(n - (splits + 1 - s) * t, n - (splits - s) * t) for s in range(1, splits + 1)]


def trendline(scored: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line y = intercept + slope * x, its R² and the row count."""
    return scored.agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.pow(F.corr(x, y), 2).alias("fit_r2"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
    )
