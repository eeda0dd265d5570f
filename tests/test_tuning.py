from dataclasses import replace

import pytest

from fraudflow.config import DEFAULT_FOREST
from fraudflow.operators import model as M
from fraudflow.operators import tuning
from fraudflow.plans import training

SMALL = tuple(replace(DEFAULT_FOREST, num_trees=trees, max_depth=2) for trees in (2, 4))


def test_the_best_mean_is_chosen_and_measured(spark, sf001, tmp_path):
    split = training.holdout_split(spark, sf001)
    registry = M.ModelRegistry(spark, str(tmp_path))
    rows = tuning.tune_forest(split, registry, "trial", SMALL).collect()
    chosen = max(rows, key=lambda r: r.cv_pr_auc)
    assert [r.selected for r in rows] == [r is chosen for r in rows]
    train, test = (split.filter(f"side = '{side}'") for side in ("train", "test"))
    model = M.fit_forest(train, SMALL[rows.index(chosen)])
    assert chosen.holdout_pr_auc == pytest.approx(M.exact_pr_auc(M.score(model, test), "probability").first()[0])
    assert [r.holdout_pr_auc for r in rows if r is not chosen] == [None]
    areas = []
    for fold in range(3):
        inside = tuning.fold_of(train.txn_id, 3) == fold
        model = M.fit_forest(train.filter(~inside), SMALL[0])
        areas.append(M.exact_pr_auc(M.score(model, train.filter(inside)), "probability").first()[0])
    assert rows[0].cv_pr_auc == pytest.approx(sum(areas) / 3)
    runs = registry.runs().collect()
    assert {(r.num_trees, r.max_depth, r.pr_auc) for r in runs} == {(r.num_trees, r.max_depth, r.cv_pr_auc) for r in rows}
    assert registry.latest_version("trial") is None


def test_little_or_no_fraud(spark, tmp_path):
    columns = "txn_id long, amount double, txn_hour int, origin_score int, key_type int, is_fraud int, side string"
    rows = [(i, float(i), 1, 1, 1, int(i == 7), "train") for i in range(30)]
    registry = M.ModelRegistry(spark, str(tmp_path))
    one = tuning.tune_forest(spark.createDataFrame(rows, columns), registry, "trial", SMALL).collect()
    assert [r.selected for r in one] == [True, False] and one[0].cv_pr_auc == one[1].cv_pr_auc and one[0].holdout_pr_auc is None
    for some in (rows[:5], []):
        with pytest.raises(M.TrainingDataError):
            tuning.tune_forest(spark.createDataFrame(some, columns), registry, "trial", SMALL)
