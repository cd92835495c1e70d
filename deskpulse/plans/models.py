"""Predictive models trained with Spark ML on held-out tickets.

Both models split by ticket id (``id % 5 == 0`` is the test set) so nothing
from a test ticket reaches training, use only facts known when a wait starts
or a ticket is created, and report their test metric beside the predictions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.status import WAIT_STATUSES
from deskpulse.operators.timeline import resolution_closing_times
from deskpulse.session import store_rows

TEST_MODULUS = 5


def is_test_ticket(col: str = "issue_tracker"):
    return F.coalesce(F.col(col) % TEST_MODULUS == 0, F.lit(False))


@dataclass
class ModelResult:
    predictions: DataFrame
    metrics: dict


def _categorical_stages(cols: list[str]):
    idx = [StringIndexer(inputCols=cols, outputCols=[f"{c}_idx" for c in cols], handleInvalid="keep")]  # one pass for all
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}_vec" for c in cols],
                        handleInvalid="keep")
    return idx + [enc], [f"{c}_vec" for c in cols]


def _text(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in cols})


BREACH_CATEGORICAL = ["escalation_level", "timeline_status", "priority_level", "product", "issue_type",
                      "issue_category", "event_hour", "event_weekday", "sla_label"]


def breach_risk_model(view: DataFrame) -> ModelResult:
    """Chance that a wait breaches its tier SLA, from facts known when it starts.

    Logistic regression over one-hot tier, status, hour, weekday, priority,
    allowance, product, issue type and category. Input is the event view
    built with ``with_keys=True``.
    """
    w = view.filter(F.col("timeline_status").isin(*WAIT_STATUSES)).select(
        "event_id", "issue_tracker", "escalation_level", "timeline_status", "priority_level", "product",
        "issue_type", "issue_category",
        F.hour("event_timestamp").alias("event_hour"),
        F.weekday("event_timestamp").alias("event_weekday"),
        F.col("sla_seconds").alias("sla_label"),
        F.col("tier_sla_breached").cast("double").alias("label"),
    )
    w = store_rows(_text(w, BREACH_CATEGORICAL))  # read by each stage of the fit, by the test and by the predictions
    stages, vecs = _categorical_stages(BREACH_CATEGORICAL)
    assembler = VectorAssembler(inputCols=vecs, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    train = w.filter(~is_test_ticket())
    test = w.filter(is_test_ticket())
    model = Pipeline(stages=stages + [assembler, lr]).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    preds = scored.select("event_id", vector_to_array("probability")[1].alias("breach_probability"))
    return ModelResult(preds, {"test_auc": auc})


RESOLUTION_CATEGORICAL = ["issue_category", "product", "status", "sub_module", "issue_type", "priority_level",
                          "region_name", "created_hour", "created_weekday", "created_month"]


def resolution_time_model(log: DataFrame, tickets: DataFrame, sla: DataFrame, schools: DataFrame) -> ModelResult:
    """Predict resolution seconds from what is known at ticket creation.

    Gradient-boosted trees with absolute loss on ``ln(1 + seconds)``, which
    targets the median in log space, over ticket attributes, SLA priority and
    allowance, school region and creation hour, weekday and month.
    """
    from deskpulse.operators.enrich import sla_allowances
    from deskpulse.operators.broadcast import bounded_broadcast

    target = resolution_closing_times(log).filter(F.col("resolution_time_seconds").isNotNull()).select(
        "issue_tracker", "resolution_time_seconds")
    allow = bounded_broadcast(sla_allowances(sla).select(F.col("id").alias("_sla"), "priority_level", "sla_seconds"))
    region = schools.select(F.col("id").alias("_school"), "region_name")
    t = tickets.join(allow, tickets["sla"] == allow["_sla"], "left").join(
        region, tickets["school"] == region["_school"], "left")
    ex = t.join(target, t["id"] == target["issue_tracker"], "inner").select(
        "issue_tracker", "issue_category", "product", "status", "sub_module", "issue_type", "priority_level",
        "region_name",
        F.hour("created_at").alias("created_hour"), F.weekday("created_at").alias("created_weekday"),
        F.month("created_at").alias("created_month"),
        F.col("sla_seconds").cast("double").alias("sla_seconds"),
        F.col("sla_seconds").isNull().cast("double").alias("sla_missing"),
        F.log1p(F.greatest(F.col("resolution_time_seconds"), F.lit(0)).cast("double")).alias("label"),
    )
    ex = _text(ex, RESOLUTION_CATEGORICAL)
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in RESOLUTION_CATEGORICAL]
    # A tree needs a bin for each value of a text column, and one for unseen values.
    kinds = ex.agg(*[F.count_distinct(c).alias(c) for c in RESOLUTION_CATEGORICAL]).first()
    imputer = Imputer(inputCols=["sla_seconds"], outputCols=["sla_seconds_f"], strategy="median")
    assembler = VectorAssembler(inputCols=[f"{c}_idx" for c in RESOLUTION_CATEGORICAL]
                                + ["sla_seconds_f", "sla_missing"], outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute", maxIter=60, maxDepth=5,
                       maxBins=max(64, *(n + 2 for n in kinds)), seed=7)
    train = ex.filter(~is_test_ticket())
    test = ex.filter(is_test_ticket())
    model = Pipeline(stages=stages + [imputer, assembler, gbt]).fit(train)
    scored = model.transform(test).withColumn("predicted_seconds", F.greatest(F.expm1("prediction"), F.lit(0.0)))
    # the baseline is reported only; an approximate median (rank error 1e-5)
    # keeps the summary bounded
    median = train.agg(F.percentile_approx("label", 0.5, 100000).alias("m")).first()["m"]
    err = scored.agg(
        F.avg(F.abs(F.log1p("predicted_seconds") - F.col("label"))).alias("model"),
        F.avg(F.abs(F.lit(median) - F.col("label"))).alias("baseline"),
    ).first()
    preds = scored.select("issue_tracker", F.col("predicted_seconds").cast("double"))
    return ModelResult(preds, {"model_mean_error": err["model"], "median_mean_error": err["baseline"]})
