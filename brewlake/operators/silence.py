"""How likely customers are to stay away, learned from how they stayed away before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("rate", "recent", "days_since", "tenure")


def _known(events: DataFrame, until: dt.datetime) -> DataFrame:
    """Events of a customer that had happened and arrived before ``until``."""
    end = F.lit(until).cast("timestamp_ntz")
    return events.where(F.col("customerId").isNotNull() & (F.col("created") < end) & (F.col("ingestedAt") < end))


def _habits(events: DataFrame, until: dt.datetime, days: int) -> DataFrame:
    """How often and how lately each customer was seen before ``until``, whatever length of history there is."""
    end = F.lit(until).cast("timestamp_ntz")
    age = F.timestamp_diff("SECOND", F.col("created"), end) / 86_400
    seen = _known(events, until).groupBy("customerId").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(age <= days).alias("_recent"), F.min(age).alias("_last"), F.max(age).alias("_first"))
    # The span of the whole history, so that a rate means the same at an earlier time.
    span = F.greatest(_known(events, until).agg(F.max(age)).scalar(), F.lit(1.0))
    return seen.select("customerId", F.log1p(F.col("_n") * days / span).alias("rate"), F.log1p("_recent").alias("recent"),
                       F.log1p("_last").alias("days_since"), (F.col("_first") / span).alias("tenure"))


def silence_scores(events: DataFrame, cutoff: dt.datetime, days: int = 14) -> DataFrame:
    """``customerId, silence_score``: the probability that a customer has no event in the ``days`` from ``cutoff``.

    Only events that had arrived by the cutoff are read. A logistic regression learns from the last ``days`` before it: who, by
    what was known at their start, was silent in them. It is fitted by passes over the stored customers, each of which
    returns one gradient. Without both outcomes to learn from, every customer gets the share seen, or a half if there is none.
    """
    earlier = cutoff - dt.timedelta(days=days)
    known = _known(events, cutoff)
    came_back = known.where(F.col("created") >= F.lit(earlier).cast("timestamp_ntz")).select("customerId").distinct()
    past = _habits(known, earlier, days).join(came_back.withColumn("_back", F.lit(1)), "customerId", "left").withColumn(
        "silent", F.when(F.col("_back").isNull(), 1.0).otherwise(0.0)).checkpoint()
    now = _habits(known, cutoff, days)
    total, silent = past.agg(F.count(F.lit(1)), F.sum("silent")).first()
    if not total or silent in (0, total):
        return now.select("customerId", F.lit(silent / total if total else 0.5).alias("silence_score"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(labelCol="silent", regParam=1e-4).fit(vectors.transform(past))
    scored = model.transform(vectors.transform(now))
    return scored.select("customerId", vector_to_array("probability")[1].alias("silence_score"))
