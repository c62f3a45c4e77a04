"""Risk of a low satisfaction rating, learned from answered surveys and scored on resolved conversations.

Features come from Spark aggregates over messages and events per
conversation; the model is a distributed logistic regression, so training
and scoring both run on the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.operators.scope import first_response_detail, in_scope_conversations, keep_in_scope
from tallydesk.operators.service_times import conversation_message_stats
from tallydesk.plans.storage import shared_work_dir
from tallydesk.sources.tables import HelpDesk

FEATURES = [
    "log_first_response",
    "answered_by_human",
    "log_messages",
    "incoming",
    "human_replies",
    "bot_replies",
    "bot_share",
    "resolutions",
    "reopened",
    "weekend",
    "hour",
]


def conversation_features(hd: HelpDesk) -> DataFrame:
    """One feature row per in-scope conversation, plus its status."""
    conv = in_scope_conversations(hd).select(F.col("id").alias("conversation_id"), "status", "created_at")
    stats = conversation_message_stats(hd).select("conversation_id", "total", "incoming", "human_replies", "bot_replies")
    first = first_response_detail(hd).select("conversation_id", "first_response_seconds")
    resolved = (
        hd.events.filter((F.col("name") == "conversation_resolved") & F.col("conversation_id").isNotNull())
        .groupBy("conversation_id")
        .agg(F.count_distinct("id").alias("resolutions"))
    )
    j = conv.join(stats, "conversation_id", "left").join(first, "conversation_id", "left").join(resolved, "conversation_id", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("double")
    bots = F.coalesce(F.col("bot_replies"), F.lit(0)).cast("double")
    humans = F.coalesce(F.col("human_replies"), F.lit(0)).cast("double")
    frs = F.greatest(F.coalesce(F.col("first_response_seconds"), F.lit(0.0)), F.lit(0.0))
    res = F.coalesce(F.col("resolutions"), F.lit(0)).cast("double")
    return j.select(
        "conversation_id",
        "status",
        F.log1p(frs).alias("log_first_response"),
        F.col("first_response_seconds").isNotNull().cast("double").alias("answered_by_human"),
        F.log1p(total).alias("log_messages"),
        F.coalesce(F.col("incoming"), F.lit(0)).cast("double").alias("incoming"),
        humans.alias("human_replies"),
        bots.alias("bot_replies"),
        F.when(bots + humans > 0, bots / (bots + humans)).otherwise(F.lit(0.0)).alias("bot_share"),
        res.alias("resolutions"),
        (res > 1).cast("double").alias("reopened"),
        F.dayofweek("created_at").isin(1, 7).cast("double").alias("weekend"),
        F.hour("created_at").cast("double").alias("hour"),
    )


def survey_labels(hd: HelpDesk, max_low: int = 3) -> DataFrame:
    """Answered conversations with ``low = 1`` when any in-scope answer rated at most ``max_low``."""
    answers = keep_in_scope(hd.csat, hd).filter(F.col("rating").isNotNull())
    return answers.groupBy("conversation_id").agg((F.min("rating") <= max_low).cast("double").alias("low"))


def train_risk_model(training: DataFrame) -> PipelineModel:
    """Fit scaling and a logistic regression on rows with ``low`` labels; unweighted, so its scores are probabilities."""
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_x", labelCol="low", regParam=0.01, maxIter=50),
        ]
    )
    return pipe.fit(training)


def csat_risk_model(hd: HelpDesk, max_low: int = 3) -> DataFrame:
    """Score resolved in-scope conversations for the risk of a low rating.

    Output: ``conversation_id, risk`` (probability of a rating at or below
    ``max_low``) and ``answered``/``low`` showing the survey outcome where one
    exists. Without answers the risk is NULL; when every answer falls on one
    side the risk is that observed rate.
    """
    # Features feed the scaler fit, every optimiser pass and the scoring, so
    # they are computed once and checkpointed to the shared folder.
    shared_work_dir(hd.conversations.sparkSession)
    feats = conversation_features(hd).checkpoint()
    labels = survey_labels(hd, max_low).checkpoint()
    training = feats.join(labels, "conversation_id")
    stats = training.agg(F.count(F.lit(1)).alias("n"), F.sum("low").alias("lows")).first()
    to_score = feats.filter(F.col("status") == 1).join(labels, "conversation_id", "left")
    outcome = [F.col("low").isNotNull().alias("answered"), F.col("low").cast("boolean").alias("low")]
    if stats["n"] == 0:
        return to_score.select("conversation_id", F.lit(None).cast("double").alias("risk"), *outcome)
    if stats["lows"] in (0, stats["n"]):
        rate = float(stats["lows"]) / stats["n"]
        return to_score.select("conversation_id", F.lit(rate).alias("risk"), *outcome)
    scored = train_risk_model(training).transform(to_score)
    return scored.select("conversation_id", vector_to_array("probability")[1].alias("risk"), *outcome)
