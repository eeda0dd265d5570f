"""Choosing the parameters of the fraud forest by cross-validation."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime, timezone
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudflow.config import DEFAULT_FOREST, MODEL_LABEL, ForestParams
from fraudflow.operators import model as M
from fraudflow.session import materialize

# Tree counts and depths that are tried, the cheapest first.
GRID = tuple(replace(DEFAULT_FOREST, num_trees=trees, max_depth=depth) for trees, depth in product((50, 80), (5, 10)))


def fold_of(txn_id: Column, folds: int, seed: int = 42) -> Column:
    """A payment's fold; copies of one payment share it."""
    return F.pmod(F.xxhash64(txn_id, F.lit(seed)), F.lit(folds)).cast("int")


def holdout_area(train: DataFrame, test: DataFrame, params: ForestParams) -> float | None:
    """PR-AUC on ``test`` of a forest fitted on ``train``; null if ``test`` has no fraud. Rows of a single label teach
    nothing, so they give every payment the same score."""
    one_label = len(M.label_counts(train).take(2)) < 2
    scored = test.withColumn("probability", F.lit(0.0)) if one_label else M.score(M.fit_forest(train, params), test)
    return M.exact_pr_auc(scored, "probability").first()[0]


def tune_forest(split: DataFrame, registry: M.ModelRegistry, name: str, grid: tuple[ForestParams, ...] = GRID,
                folds: int = 3) -> DataFrame:
    """Cross-validate every combination of ``grid`` on the train side of ``split`` and fit the best one on all of it.

    ``split`` holds training rows with ``txn_id`` and ``side``. One row per combination: ``cv_pr_auc`` is the mean over the
    folds with fraud; the largest one is ``selected`` (on a tie the first of the grid) and has its PR-AUC on the test side
    as ``holdout_pr_auc``. Each combination becomes a run of ``registry`` under ``name``, without a version.
    """
    spark = split.sparkSession
    rows = materialize(split.withColumn("fold", fold_of(F.col("txn_id"), folds)))
    train, test = (rows.filter(F.col("side") == side) for side in ("train", "test"))
    labels = M.label_counts(train).collect()
    M.require_two_classes(labels)
    sizes = {"train_rows": sum(r["row_count"] for r in labels), "test_rows": test.count()}
    with_fraud = [r.fold for r in train.filter(F.col(MODEL_LABEL) == 1).select("fold").distinct().orderBy("fold").collect()]
    means = []
    for params in grid:
        started = datetime.now(timezone.utc)
        areas = [holdout_area(train.filter(F.col("fold") != fold), train.filter(F.col("fold") == fold), params)
                 for fold in with_fraud]
        means.append(sum(areas) / len(areas))
        registry.record({"run_id": uuid.uuid4().hex, "model_name": name, "started_at": started, "status": "FINISHED",
                         "num_trees": params.num_trees, "max_depth": params.max_depth, "pr_auc": means[-1], **sizes})
    best = means.index(max(means))
    out = [(params.num_trees, params.max_depth, mean, i == best, holdout_area(train, test, params) if i == best else None)
           for i, (params, mean) in enumerate(zip(grid, means))]
    return spark.createDataFrame(out, "num_trees int, max_depth int, cv_pr_auc double, selected boolean, holdout_pr_auc double")
