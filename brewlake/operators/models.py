"""Models over rating behaviour: item recommendations (item similarity) and customer segments (k-means).

Both train with Spark MLlib on DataFrames with one row a customer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.operators.events import ITEM_RATING, STORE_RATING
from brewlake.operators.gold import per_matching_profile


def recommend_items(item_ratings: DataFrame, items: DataFrame, k: int = 5, shrink: float = 1.0) -> DataFrame:
    """Top-``k`` menu items per customer that they haven't rated, from the ratings of similar customers.

    Two items are as similar as their ratings correlate over all customers. A score is the item's mean
    rating plus the customer's leanings on the items they rated, weighted by similarity; ``shrink`` holds it
    near the mean where little is known. ``items`` is a menu: its similarity matrix must fit in memory.
    ``item_ratings`` holds customerId, itemId and rating; repeated ratings of a pair are averaged.
    Output: customerId, rank, itemId, item_name, score.
    """
    names = {r.itemId: r.name for r in items.where(F.col("itemId").isNotNull()).groupBy("itemId").agg(F.min("name").alias("name")).collect()}
    menu = sorted(names)
    pairs = item_ratings.where(F.col("customerId").isNotNull() & F.col("itemId").isNotNull() & F.col("rating").isNotNull()).groupBy(
        "customerId", "itemId").agg(F.avg("rating").alias("rating"))
    numbers = items.sparkSession.createDataFrame(list(zip(menu, range(len(menu)))), "itemId string, item int")
    # One row a customer; each holds at most the menu.
    customers = pairs.join(F.broadcast(numbers), "itemId", "left").groupBy("customerId").agg(
        F.collect_list(F.when(F.col("item").isNotNull(), F.struct("item", "rating"))).alias("rated")).checkpoint()
    means = np.full(len(menu), np.nan)
    for r in customers.select(F.explode("rated").alias("r")).groupBy("r.item").agg(F.avg("r.rating").alias("mean")).collect():
        means[r.item] = r["mean"]
    similarity = _item_similarity(customers, means)
    fallback = float(np.nanmean(means)) if np.isfinite(means).any() else 0.0

    def recommend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            leaning, seen = np.zeros((len(batch), len(menu))), np.zeros((len(batch), len(menu)), bool)
            for row, rated in enumerate(batch["rated"]):
                for r in rated:
                    leaning[row, r["item"]], seen[row, r["item"]] = r["rating"] - means[r["item"]], True
            score = np.where(np.isnan(means), fallback, means) + leaning @ similarity / (seen @ np.abs(similarity) + shrink)
            best = np.argsort(np.where(seen, np.inf, -score), axis=1, kind="stable")[:, :k]
            row, rank = np.nonzero(~np.take_along_axis(seen, best, axis=1))
            item = best[row, rank]
            if not len(item):
                continue
            yield pd.DataFrame({"customerId": batch["customerId"].to_numpy()[row], "rank": rank + 1, "itemId": [menu[i] for i in item],
                                "item_name": [names[menu[i]] for i in item], "score": score[row, item]})

    return customers.mapInPandas(recommend, "customerId string, rank int, itemId string, item_name string, score double")


def _item_similarity(customers: DataFrame, means: np.ndarray) -> np.ndarray:
    """Correlation of every two items' ratings over all customers; an item not rated counts with its mean."""
    size = len(means)
    if customers.where(F.size("rated") > 0).limit(2).count() < 2:
        return np.zeros((size, size))
    centre = F.expr("array(" + ", ".join(f"{m}D" for m in np.nan_to_num(means).tolist()) + ")")
    ratings = F.map_from_entries("rated")
    leaning = F.transform(centre, lambda mean, i: F.coalesce(ratings[i] - mean, F.lit(0.0)))
    matrix = Correlation.corr(customers.select(array_to_vector(leaning).alias("leaning")), "leaning").first()[0].toArray()
    np.fill_diagonal(matrix, 0)
    return np.nan_to_num(matrix)


SEGMENT_FEATURES = ("log_ratings", "avg_rating", "store_share", "item_share",
                    "morning_share", "afternoon_share", "evening_share", "night_share")


def customer_behaviour(silver: DataFrame) -> DataFrame:
    """Per customer: rating volume, mean, store and item shares and time-of-day shares."""
    hour = F.hour("created")
    n = F.count(F.lit(1))
    return silver.groupBy("customerId").agg(
        n.alias("ratings"),
        F.avg("rating").alias("avg_rating"),
        (F.count_if(F.col("ratingType") == STORE_RATING) / n).alias("store_share"),
        (F.count_if(F.col("ratingType") == ITEM_RATING) / n).alias("item_share"),
        (F.count_if(hour.between(6, 11)) / n).alias("morning_share"),
        (F.count_if(hour.between(12, 17)) / n).alias("afternoon_share"),
        (F.count_if(hour.between(18, 23)) / n).alias("evening_share"),
        (F.count_if(hour.between(0, 5)) / n).alias("night_share"),
    ).withColumn("avg_rating", F.coalesce("avg_rating", F.lit(0.0)))


def segment_customers(ratings: DataFrame, k: int = 4, seed: int = 7, profiles: DataFrame | None = None) -> DataFrame:
    """Cluster customers into ``k`` segments on standardised behaviour features.

    ``ratings`` are enriched ratings, or plain rating events if ``profiles`` is given.
    """
    features = customer_behaviour(ratings)
    if profiles is not None:
        features = per_matching_profile(features, profiles, ("ratings",))
    features = features.withColumn("log_ratings", F.log1p("ratings"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment"),
    ])
    model = pipeline.fit(features)
    return model.transform(features).select(
        "customerId", F.col("segment").cast("int").alias("segment"), "ratings",
        *[c for c in SEGMENT_FEATURES if c != "log_ratings"],
    )
