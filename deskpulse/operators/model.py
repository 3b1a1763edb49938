"""Churn model: reproducible splits, MLlib training and search, scoring and
evaluation of any scored company table.

The training data never leaves the cluster: MLlib fits on the DataFrame and
scoring is ``model.transform``.  Evaluations take a scored table with
``label``, ``probability`` (of label 1) and ``prediction`` columns and are
ordinary aggregations.
"""

from __future__ import annotations

from datetime import date
from itertools import product, zip_longest
from multiprocessing.pool import ThreadPool
from random import Random
from typing import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.functions import vocab as V
from deskpulse.functions.stats import count_if, running_totals, with_scalars
from deskpulse.operators.features import LEAKY, NON_FEATURES, SIMPLE_FEATURES
from deskpulse.sources.tables import written

col = F.col

# --- splits --------------------------------------------------------------------------

HASH_BITS = 12  # 4096 hash buckets per class for the exact split


def seeded_hash(key: Column, seed: int) -> Column:
    """A 64-bit hash of (seed, key): stable across runs and partitionings."""
    return F.xxhash64(F.lit(int(seed)), key)


def unit_interval(key: Column, seed: int) -> Column:
    """A seeded pseudo-uniform value in [0, 1) from the key alone."""
    return F.pmod(seeded_hash(key, seed), F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_split(df: DataFrame, test: float = 0.2, seed: int = 42, key: str = "company_id",
                     label: str = "label") -> DataFrame:
    """Add ``split`` ('train'/'test'): per label, exactly round-half-up(test × n)
    rows are test — those with the smallest seeded hash of the key.

    The k-th smallest hash is found without sorting a class in one task: rows
    are counted per (label, hash bucket), whole buckets below the boundary go
    to test, and only the single boundary bucket of each class is ranked.
    Adding rows moves an existing row only when the counts require it.
    """
    h = seeded_hash(col(key), seed)
    base = df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(col("_h"), 64 - HASH_BITS))
    counts = base.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(label).orderBy("_b")
    totals = (counts.withColumn("_cum", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_total", F.sum("_n").over(Window.partitionBy(label)))
              .withColumn("_k", F.floor(col("_total") * F.lit(test) + F.lit(0.5)).cast("bigint"))
              .withColumn("_before", col("_cum") - col("_n")))
    # Per bucket: how many of its rows are test.
    quota = totals.select(label, "_b", F.greatest(F.least(col("_k") - col("_before"), col("_n")), F.lit(0))
                          .alias("_take"), col("_n"))
    j = base.join(quota, [label, "_b"])
    partial = j.filter((col("_take") > 0) & (col("_take") < col("_n")))
    ranked = partial.withColumn("_r", F.row_number().over(
        Window.partitionBy(label, "_b").orderBy("_h", key))).select(key, "_r")
    j = j.join(ranked, key, "left")
    is_test = (col("_take") >= col("_n")) | (col("_r") <= col("_take"))
    return j.select(*df.columns, F.when(is_test, "test").otherwise("train").alias("split"))


def ab_split(scored: DataFrame, fraction: float = 0.5, seed: int = 42, key: str = "company_id",
             min_probability: float = V.HIGH_RISK) -> DataFrame:
    """Treatment or control for high-risk companies from a seeded key hash."""
    pop = scored.filter(col("probability") > min_probability)
    grp = F.when(unit_interval(col(key), seed) < fraction, "treatment").otherwise("control")
    return pop.select(key, "probability", grp.alias("grp")).orderBy(key)


# --- training --------------------------------------------------------------------------

def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights n ÷ (2 × class count) joined to every row."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_cls"))
    total = F.sum("_cls").over(Window.partitionBy())
    w = counts.select(label, (total / (F.lit(2.0) * col("_cls"))).alias("weight"))
    return df.join(F.broadcast(w), label)


def forest(features: Sequence[str] = SIMPLE_FEATURES, trees: int = 100, depth: int = 10, seed: int = 42) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep"),
        RandomForestClassifier(labelCol="label", featuresCol="features", weightCol="weight", numTrees=trees,
                               maxDepth=depth, seed=seed),
    ])


def train_churn_model(train: DataFrame, features: Sequence[str] = SIMPLE_FEATURES, trees: int = 100,
                      depth: int = 10, seed: int = 42) -> PipelineModel:
    """Random forest on the training rows, classes balanced by weight.

    The weighted input is persisted while MLlib makes its several passes.
    """
    data = class_weights(train).persist()
    try:
        return forest(features, trees, depth, seed).fit(data)
    finally:
        data.unpersist()


def probability_of_one(df: DataFrame, out: str = "probability") -> DataFrame:
    p = vector_to_array(col("probability"))[1]
    return df.withColumn(out, p)


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("company_id", "label")) -> DataFrame:
    """company_id, label, probability of label 1, prediction (p > 0.5)."""
    scored = model.transform(df).withColumn("_p", vector_to_array(col("probability"))[1])
    return scored.select(*keep, col("_p").alias("probability"),
                         (col("_p") > 0.5).cast("int").alias("prediction"))


def feature_importance(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """Input features ranked by the forest's importance (they sum to 1)."""
    assembler, clf = model.stages[0], model.stages[-1]
    names = assembler.getInputCols()
    imp = clf.featureImportances.toArray().tolist()
    rows = [(n, float(v)) for n, v in zip(names, imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(col("importance").desc(), col("feature"))
    return df.withColumn("rank", F.row_number().over(w)).orderBy("rank")


#: Settings that the model search draws from.
SEARCH_SPACE = {
    LogisticRegression: {"regParam": (0.0, 0.001, 0.01, 0.03, 0.1, 0.3), "elasticNetParam": (0.0, 0.5, 1.0), "maxIter": (50,)},
    RandomForestClassifier: {"numTrees": (20, 50, 100), "maxDepth": (4, 6, 8, 10), "minInstancesPerNode": (1, 5)},
    GBTClassifier: {"maxIter": (10, 20), "maxDepth": (2, 3, 4), "stepSize": (0.05, 0.1, 0.2)},
}
FOLDS = 3


def candidates(n: int, seed: int) -> list[tuple[str, str, object]]:
    """``n`` different models to try (at most the 60 of the search space): the
    algorithms take turns, each with its settings in random order."""
    queues = []
    for make, space in SEARCH_SPACE.items():
        settings = [dict(zip(space, values)) for values in product(*space.values())]
        Random(seed).shuffle(settings)
        queues.append([(make, chosen) for chosen in settings])
    turns = [one for turn in zip_longest(*queues) for one in turn if one]
    common = {"labelCol": "label", "featuresCol": "features", "weightCol": "weight"}
    return [(make.__name__, ",".join(f"{k}={v}" for k, v in chosen.items()),
             make(**common, **chosen, **({} if make is LogisticRegression else {"seed": seed}))) for make, chosen in turns[:n]]


def with_folds(df: DataFrame, seed: int) -> DataFrame:
    """Add ``fold`` (0 to 2); each fold holds a third of every class."""
    first = stratified_split(df, 1 / 3, seed)
    rest = stratified_split(first.filter(col("split") == "train").drop("split"), 1 / 2, seed + 1)
    return (first.filter(col("split") == "test").withColumn("fold", F.lit(0))
            .unionByName(rest.withColumn("fold", F.when(col("split") == "test", 1).otherwise(2)))).drop("split")


def f1_of_churners(scored: DataFrame) -> float:
    """F1 score of label 1; 0 if no company has or is given that label."""
    hits, named = scored.agg(F.sum(col("label") * col("prediction")), F.sum(col("label") + col("prediction"))).first()
    return float(2 * hits / named) if named else 0.0


def halving_search(trials: int, score: Callable[[int, int], float]) -> list[list[float]]:
    """Scores of each trial by fold. All trials run on the first fold; after each
    fold the better half by mean score goes on, so most effort goes to good ones."""
    scores: list[list[float]] = [[] for _ in range(trials)]
    left = list(range(trials))
    for fold in range(FOLDS):
        with ThreadPool(4) as pool:  # the trials are small Spark jobs that can share a cluster
            for k, value in zip(left, pool.map(lambda k: score(k, fold), left)):
                scores[k].append(value)
        if fold < FOLDS - 1:
            left = sorted(left, key=lambda k: (-sum(scores[k]), k))[:(len(left) + 1) // 2]
    return scores


CATEGORICAL = ["segment", "company_size"]


def full_inputs(df: DataFrame) -> list[str]:
    """Numeric model inputs of the full feature table: every numeric column
    except ids, the label and the score-derived columns."""
    numeric = ("int", "bigint", "double", "float")
    return [f.name for f in df.schema.fields
            if f.name not in NON_FEATURES and f.name not in LEAKY
            and (f.dataType.simpleString() in numeric or f.dataType.simpleString().startswith("decimal"))]


def input_stages(df: DataFrame, preset: str = "simple", features: Sequence[str] = SIMPLE_FEATURES) -> list:
    """Stages that build the ``features`` vector.

    ``simple``: the given numeric columns as they are.  ``full``: numeric
    columns of the feature table with missing values imputed by the median,
    plus one-hot encoded segment and company size.
    """
    if preset == "simple":
        return [VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")]
    if preset != "full":
        raise ValueError("preset must be 'simple' or 'full'")
    nums = full_inputs(df)
    imputed = [f"{c}__imp" for c in nums]
    cats = [c for c in CATEGORICAL if c in df.columns]
    return [
        Imputer(inputCols=nums, outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=cats, outputCols=[f"{c}__idx" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}__idx" for c in cats], outputCols=[f"{c}__vec" for c in cats],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + [f"{c}__vec" for c in cats], outputCol="features",
                        handleInvalid="keep"),
    ]


def _numeric_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[col(c).cast("double").alias(c) if c in cols else col(c) for c in df.columns])


def select_churn_model(train: DataFrame, features: Sequence[str] = SIMPLE_FEATURES, max_trials: int = 20,
                       seed: int = 42, preset: str = "simple") -> tuple[PipelineModel, DataFrame]:
    """Try ``max_trials`` models by cross-validation with successive halving, rank
    them by the F1 score of the churn class (those tested on more folds first) and
    refit the best on all of ``train``.  Returns that model and the trial table."""
    spark = train.sparkSession
    if preset == "full":
        train = _numeric_double(train, full_inputs(train))
    everything = class_weights(train).persist()
    # Read back from storage, the rows are dealt by size. The many small partitions that the
    # joins leave would each cost a task in every pass of every trial.
    folds = written(with_folds(everything, seed + 1), "folds")
    # Preprocessing is fitted once per fold, without the fold's own rows; every
    # trial then reads the same cached feature vectors.
    vectors = []
    for fold in range(FOLDS):
        prep = Pipeline(stages=input_stages(train, preset, features)).fit(folds.filter(col("fold") != fold))
        vectors.append(prep.transform(folds).select("label", "weight", "features", "fold").persist())
    tried = candidates(max_trials, seed)

    def score(k: int, fold: int) -> float:
        model = tried[k][2].fit(vectors[fold].filter(col("fold") != fold))
        return f1_of_churners(model.transform(vectors[fold].filter(col("fold") == fold)))

    scores = halving_search(len(tried), score)
    rows = [(k + 1, *tried[k][:2], len(found), sum(found) / len(found)) for k, found in enumerate(scores)]
    rows.sort(key=lambda row: (-row[3], -row[4], row[0]))
    final = Pipeline(stages=[*input_stages(train, preset, features), tried[rows[0][0] - 1][2]]).fit(everything)
    for frame in (everything, *vectors):
        frame.unpersist()
    table = spark.createDataFrame([(*row, rank) for rank, row in enumerate(rows, 1)],
                                  "trial int, algorithm string, params string, folds int, f1_score double, rank int")
    return final, table.orderBy("rank")


# --- scoring ---------------------------------------------------------------------------

def risk_segment(p: Column) -> Column:
    return (F.when(p > 0.7, "Critical").when(p > 0.5, "High").when(p > 0.3, "Medium").otherwise("Low"))


def score_companies(model: PipelineModel, companies: DataFrame, scored_at) -> DataFrame:
    """Probability, label, confidence and risk segment for every company."""
    s = model.transform(companies).withColumn("churn_probability", vector_to_array(col("probability"))[1])
    p = col("churn_probability")
    return s.select("company_id", "company_name", "label", p,
                    (p > 0.5).cast("int").alias("predicted_label"),
                    F.greatest(p, 1 - p).alias("confidence"),
                    risk_segment(p).alias("risk_segment"),
                    V.ts(scored_at).alias("scored_at")).orderBy("company_id")


# --- evaluation of a scored table ----------------------------------------------------------

def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts for all four (label, prediction) pairs, zeros included."""
    counts = scored.agg(*[count_if((col("label") == a) & (col("prediction") == b)).alias(f"c{a}{b}")
                          for a in (0, 1) for b in (0, 1)])
    cells = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"), col(f"c{a}{b}").alias("companies"))
                      for a in (0, 1) for b in (0, 1)])
    return counts.select(F.explode(cells).alias("c")).select("c.*")


def classification_report(scored: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means."""
    c = scored.agg(*[count_if((col("label") == a) & (col("prediction") == b)).alias(f"c{a}{b}")
                     for a in (0, 1) for b in (0, 1)])

    def div(a: Column, b: Column) -> Column:
        return F.when(b > 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))

    tp1, fp1, fn1 = col("c11"), col("c01"), col("c10")
    tp0, fp0, fn0 = col("c00"), col("c10"), col("c01")
    c = c.select("*",
                 div(tp0, tp0 + fp0).alias("p0"), div(tp0, tp0 + fn0).alias("r0"),
                 div(tp1, tp1 + fp1).alias("p1"), div(tp1, tp1 + fn1).alias("r1"),
                 (tp0 + fn0).alias("s0"), (tp1 + fn1).alias("s1"))
    c = c.select("*", div(2 * col("p0") * col("r0"), col("p0") + col("r0")).alias("f0"),
                 div(2 * col("p1") * col("r1"), col("p1") + col("r1")).alias("f1"),
                 (col("s0") + col("s1")).alias("n"))

    def wavg(a: str, b: str) -> Column:
        return div(col(a) * col("s0") + col(b) * col("s1"), col("n"))

    def row(name: Column, p: Column, r: Column, f: Column, n: Column) -> Column:
        return F.struct(name.alias("class_label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1_score"), n.alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row(F.lit("0"), col("p0"), col("r0"), col("f0"), col("s0")),
        row(F.lit("1"), col("p1"), col("r1"), col("f1"), col("s1")),
        row(F.lit("accuracy"), none, none, div(tp0 + tp1, col("n")), col("n")),
        row(F.lit("macro avg"), (col("p0") + col("p1")) / 2, (col("r0") + col("r1")) / 2,
            (col("f0") + col("f1")) / 2, col("n")),
        row(F.lit("weighted avg"), wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), col("n")),
    )
    return c.select(F.explode(rows).alias("r")).select("r.*")


def roc_curve(scored: DataFrame) -> DataFrame:
    """TPR and FPR at every distinct probability, with the area under the curve.

    Counts are aggregated per distinct probability; cumulative counts from the
    highest threshold down are a distributed running sum.  AUC is the
    Mann-Whitney statistic (ties count one half), which equals the trapezoid
    area.
    """
    per = scored.groupBy(col("probability").alias("threshold")).agg(
        count_if(col("label") == 1).alias("pos"), count_if(col("label") == 0).alias("neg"))
    totals = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    r = with_scalars(running_totals(per, col("threshold").desc(), ["pos", "neg"]), totals)
    # Negatives strictly below this threshold = N − cumulative negatives at or above it.
    r = r.withColumn("_u", col("pos") * (col("N") - col("cum_neg")) + col("pos") * col("neg") * 0.5)
    auc = r.agg(F.sum("_u").alias("_u"), F.first("P").alias("P"), F.first("N").alias("N")).select(
        F.try_divide(col("_u"), (col("P") * col("N")).cast("double")).alias("auc"))
    return with_scalars(r, auc).select(
        "threshold",
        F.try_divide(col("cum_pos").cast("double"), col("P")).alias("tpr"),
        F.try_divide(col("cum_neg").cast("double"), col("N")).alias("fpr"),
        "auc").orderBy(col("threshold").desc())


def risk_dashboard(scored: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies, mean probability and monthly volume at risk per segment."""
    j = scored.join(companies.select("company_id", "monthly_transaction_volume"), "company_id", "left")
    g = j.groupBy(risk_segment(col("probability")).alias("risk_segment")).agg(
        F.count(F.lit(1)).alias("companies"), F.avg("probability").alias("avg_probability"),
        F.sum("monthly_transaction_volume").cast("decimal(25,2)").alias("volume_at_risk"))
    order = (F.when(col("risk_segment") == "Critical", 1).when(col("risk_segment") == "High", 2)
             .when(col("risk_segment") == "Medium", 3).otherwise(4))
    return g.orderBy(order)


def probability_histogram(scored: DataFrame, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins between the lowest and highest probability."""
    p = scored.select(col("probability").cast("double").alias("p")).filter(col("p").isNotNull())
    rng = p.agg(F.min("p").alias("lo"), F.max("p").alias("hi"), F.count(F.lit(1)).alias("_n"))
    width = (col("hi") - col("lo")) / F.lit(float(bins))
    rng = rng.select("lo", "hi", width.alias("width"))
    b = F.when(col("width") > 0, F.least(F.floor((col("p") - col("lo")) / col("width")) + 1, F.lit(bins))
               ).otherwise(F.lit(1)).cast("int")
    counts = with_scalars(p, rng).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("companies"))
    grid = rng.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "width")
    return grid.join(counts, "bin", "left").select(
        "bin", (col("lo") + (col("bin") - 1) * col("width")).alias("bin_start"),
        (col("lo") + col("bin") * col("width")).alias("bin_end"),
        F.coalesce(col("companies"), F.lit(0)).alias("companies")).orderBy("bin")


def outreach_lists(scored: DataFrame, companies: DataFrame, complaints: DataFrame, top_high: int = 10) -> DataFrame:
    """All Critical, the ``top_high`` riskiest High, and alerts (p > 0.8 and complaints > 5)."""
    base = (scored.select("company_id", "probability")
            .join(companies.select("company_id", "company_name"), "company_id", "left")
            .join(complaints, "company_id", "left").fillna(0, subset=["complaints"]))
    p = col("probability")
    critical = base.filter(p > 0.7).withColumn("list_name", F.lit("critical"))
    high = (base.filter((p > 0.5) & (p <= 0.7)).orderBy(p.desc(), col("company_id")).limit(top_high)
            .withColumn("list_name", F.lit("high_top10")))
    alert = base.filter((p > 0.8) & (col("complaints") > 5)).withColumn("list_name", F.lit("alert"))
    cols = ["list_name", "company_id", "company_name", "probability", "complaints"]
    return (critical.select(*cols).unionByName(high.select(*cols)).unionByName(alert.select(*cols))
            .orderBy("list_name", p.desc(), "company_id"))


def model_health(scored: DataFrame, active_companies: DataFrame, drift: DataFrame, as_of_date: date,
                 trained_on: date, min_accuracy: float = 0.75, max_drift: float = 0.15,
                 max_age_months: float = 3.0) -> DataFrame:
    """Recent accuracy, largest drift and model age, and whether to retrain."""
    ev = scored.join(active_companies, "company_id", "left_semi").agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.try_divide(count_if(col("prediction") == col("label")).cast("double"), F.count(F.lit(1))).alias("accuracy"))
    d = drift.agg(F.max("drift").alias("max_drift"))
    age = F.months_between(F.lit(as_of_date), F.lit(trained_on), False)
    row = with_scalars(ev, d).withColumn("model_age_months", age)
    reasons = F.array_compact(F.array(
        F.when(col("accuracy") < min_accuracy, F.lit("accuracy")),
        F.when(col("max_drift") > max_drift, F.lit("drift")),
        F.when(col("model_age_months") > max_age_months, F.lit("age"))))
    return row.select("evaluated", "accuracy", "max_drift", "model_age_months",
                      (F.size(reasons) > 0).alias("retrain"), reasons.alias("reasons"))
