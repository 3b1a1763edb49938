"""The model search uses its budget and keeps the model with the best F1 score."""

from __future__ import annotations

from deskpulse.operators import model as M


def test_halving_keeps_the_better_half():
    asked = []

    def score(trial, fold):
        asked.append((trial, fold))
        return trial / 20

    scores = M.halving_search(20, score)
    assert [len(s) for s in scores] == [1] * 10 + [2] * 5 + [3] * 5
    assert len(asked) == len(set(asked)) == 35


def test_candidates_fill_the_budget():
    names = [(algorithm, params) for algorithm, params, _ in M.candidates(20, 42)]
    assert len(set(names)) == 20 and len({algorithm for algorithm, _ in names[:3]}) == 3
    assert names == [(algorithm, params) for algorithm, params, _ in M.candidates(20, 42)]
    assert len(M.candidates(1000, 42)) == 60


def test_best_score_wins(spark):
    rows = [(f"C{k:03}", int(k % 3 == 0), float(k % 3 == 0) + k % 7 / 10, float(k % 5)) for k in range(120)]
    train = spark.createDataFrame(rows, "company_id string, label int, signal double, noise double")
    folds = M.with_folds(train, 1).groupBy("fold", "label").count().collect()
    assert sorted(r["count"] for r in folds if r["label"] == 1) == [13, 13, 14] and len(folds) == 6
    best, trials = M.select_churn_model(train, ["signal", "noise"], max_trials=4)
    found = trials.collect()
    assert [r["rank"] for r in found] == [1, 2, 3, 4] and [r["folds"] for r in found] == [3, 2, 1, 1]
    assert found[0]["f1_score"] > 0.9 and type(best.stages[-1]).__name__.startswith(found[0]["algorithm"][:3])
    assert M.f1_of_churners(best.transform(train)) > 0.9


def test_f1_without_any_churner(spark):
    assert M.f1_of_churners(spark.createDataFrame([(0, 0.0)], "label int, prediction double")) == 0.0
    assert M.f1_of_churners(spark.createDataFrame([(1, 1.0), (1, 0.0), (0, 1.0)], "label int, prediction double")) == 0.5


def test_small_training_data_is_read_in_few_tasks(spark, monkeypatch):
    partitions = []
    fit = M.LogisticRegression.fit
    monkeypatch.setattr(M.LogisticRegression, "fit", lambda self, df: partitions.append(df.rdd.getNumPartitions()) or fit(self, df))
    rows = [(f"C{k:03}", int(k % 3 == 0), float(k % 7)) for k in range(60)]
    train = spark.createDataFrame(rows, "company_id string, label int, signal double").coalesce(1)
    settings = {"spark.sql.shuffle.partitions": "100", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        M.select_churn_model(train, ["signal"], max_trials=1)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(partitions) >= 3 and max(partitions[:3]) <= 2 * spark.sparkContext.defaultParallelism
