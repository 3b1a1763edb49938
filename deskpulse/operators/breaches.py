"""Which open tickets will miss their SLA target, learned from finished ones.

Inputs are what is known while a ticket is open: its kind, its company, its agent and how
often the company's earlier tickets missed their target. That history follows time: each
ticket sees only those finished before the day it was opened, and only tickets of the
training period ever count, so no outcome of a later ticket reaches any prediction.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions import vocab as V
from deskpulse.operators.model import roc_curve
from deskpulse.sources.tables import Tables

col = F.col

TEST_DAYS = 30
KINDS = ["priority", "category", "subcategory", "channel", "segment", "company_size", "team", "weekday"]
NUMBERS = ["past_breach_rate", "past_tickets"]


def breach_inputs(t: Tables, as_of: datetime, test_days: int = TEST_DAYS) -> DataFrame:
    """Finished and active tickets with the model's inputs: `ticket_id`, `split` (train, test
    or active), `label` (1 for a breach; null while active) and the inputs."""
    cutoff = V.ts(V.day_cutoff(as_of, test_days))
    finished = V.is_resolved() & col("sla_breached").isNotNull()
    tickets = t.tickets_once(finished | V.is_active(), columns=[
        "company_id", "agent_id", "created_at", "closed_at", "status", "sla_breached", *KINDS[:4]])
    tickets = tickets.select(
        "ticket_id", "company_id", "agent_id", "closed_at", F.to_date("created_at").alias("day"), *KINDS[:4],
        F.date_format("created_at", "E").alias("weekday"),
        F.when(V.is_active(), "active").when(col("created_at") < cutoff, "train").otherwise("test").alias("split"),
        F.when(finished, col("sla_breached").cast("int")).alias("label"))
    # one row per company and day, so that a large account's history stays short
    ended = (tickets.filter((col("split") == "train") & col("closed_at").isNotNull())
             .groupBy("company_id", F.to_date("closed_at").alias("day")).agg(F.count("label").alias("n"), F.sum("label").alias("b")))
    days = tickets.groupBy("company_id", "day").agg(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("b"))
    earlier = Window.partitionBy("company_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    past = days.unionByName(ended).groupBy("company_id", "day").agg(F.sum("n").alias("n"), F.sum("b").alias("b")).select(
        "company_id", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("n", "b")])
    return (tickets.join(past, ["company_id", "day"], "left")
            .join(t.companies.select("company_id", "segment", "company_size"), "company_id", "left")
            .join(t.agents.select("agent_id", "team"), "agent_id", "left")
            .select("ticket_id", "split", "label", *[F.coalesce(c, F.lit("unknown")).alias(c) for c in KINDS],
                    ((F.coalesce("b", F.lit(0)) + 2) / (F.coalesce("n", F.lit(0)) + 4)).alias("past_breach_rate"),
                    F.log1p(F.coalesce("n", F.lit(0))).alias("past_tickets")))


def train_breach_model(inputs: DataFrame) -> PipelineModel:
    """A logistic regression on the training rows. Without rows of both outcomes the model
    gives every ticket the known share of breaches, or 0.5 if nothing is known."""
    train = inputs.filter(col("split") == "train")
    known, breaches = train.agg(F.count("label"), F.sum("label")).first()
    if not known or breaches in (0, known):
        share = breaches / known if known else 0.5
        constant = SQLTransformer(statement=f"SELECT *, CAST({share} AS DOUBLE) AS breach FROM __THIS__")
        return Pipeline(stages=[constant]).fit(train)
    indexed, encoded = [f"{c}_index" for c in KINDS], [f"{c}_vector" for c in KINDS]
    return Pipeline(stages=[
        StringIndexer(inputCols=KINDS, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*encoded, *NUMBERS], outputCol="features"),
        LogisticRegression(labelCol="label", regParam=0.001, maxIter=50),
    ]).fit(train)


def score_tickets(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """Probability of a breach for each test and active ticket."""
    scored = model.transform(inputs.filter(col("split") != "train"))
    chance = col("breach") if "breach" in scored.columns else vector_to_array("probability")[1]
    return scored.select("ticket_id", "split", "label", chance.alias("probability"))


def breach_metrics(scored: DataFrame) -> DataFrame:
    """Test rows, breaches among them and the area under the ROC curve (null unless both outcomes occur)."""
    test = scored.filter(col("split") == "test").select("label", "probability")
    counts = test.agg(F.count("label").alias("tickets"), F.coalesce(F.sum("label"), F.lit(0)).alias("breaches"))
    tickets, breaches = counts.first()
    area = float(roc_curve(test).first()["auc"]) if 0 < breaches < tickets else None
    return counts.withColumn("auc", F.lit(area).cast("double"))
