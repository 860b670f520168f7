"""Offer-propensity model: the chance that a listed home receives an offer.

Features per listed home: first-week visits and distinct visitors (log-scaled), the list
price (log-scaled, with a missing flag), and one-hot market (trimmed, lower-cased) and zip.
The label is whether any offer names the home. A logistic regression from Spark MLlib is
trained on a deterministic 80% of homes (by a hash of the id) and scores every listed home;
the remaining 20% are flagged as hold-out for evaluation. Training is distributed
(tree aggregation of gradients), so it scales with the number of homes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.operators.cohorts import COHORT, first_week_visits, offered_home_ids
from marketpulse.operators.quality import normalized_market_name
from marketpulse.sources.sinks import stored

HOLDOUT_BUCKETS = 5


def offer_features(homes: DataFrame, offers: DataFrame, visits: DataFrame) -> DataFrame:
    """One row per distinct listed home version with its features and the offer label."""
    listed = (
        homes.where(F.col("list_date").isNotNull() & F.col("home_id").isNotNull())
        .select("home_id", "list_date", "market_name", "zip_code", "list_price")
        .distinct()
        .withColumn("listing_month", F.date_format("list_date", "yyyy-MM"))
    )
    early = (
        first_week_visits(homes, visits)
        .groupBy("home_id", "list_date")
        .agg(
            F.count_distinct("visit_id").alias("first_week_visits"),
            F.count_distinct("customer_id").alias("first_week_visitors"),
        )
    )
    labelled = (
        listed.join(early, ["home_id", "list_date"], "left")
        .join(offered_home_ids(offers).withColumn("received_offer", F.lit(1)), "home_id", "left")
        .fillna({"first_week_visits": 0, "first_week_visitors": 0, "received_offer": 0})
    )
    return labelled.select(
        "home_id",
        "list_date",
        "listing_month",
        "market_name",
        "zip_code",
        "list_price",
        F.col("first_week_visits").cast("bigint").alias("first_week_visits"),
        F.col("first_week_visitors").cast("bigint").alias("first_week_visitors"),
        F.col("received_offer").cast("int").alias("received_offer"),
        F.coalesce(normalized_market_name(), F.lit("(none)")).alias("market_key"),
        F.coalesce(F.col("zip_code"), F.lit("(none)")).alias("zip_key"),
        F.log1p(F.col("first_week_visits").cast("double")).alias("log_visits"),
        F.log1p(F.col("first_week_visitors").cast("double")).alias("log_visitors"),
        F.coalesce(F.log1p(F.col("list_price").cast("double")), F.lit(0.0)).alias("log_price"),
        F.col("list_price").isNull().cast("double").alias("price_missing"),
        (F.pmod(F.xxhash64("home_id"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("is_holdout"),
    )


def offer_propensity_pipeline() -> Pipeline:
    indexer = StringIndexer(
        inputCols=["market_key", "zip_key"], outputCols=["market_ix", "zip_ix"], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=["market_ix", "zip_ix"], outputCols=["market_vec", "zip_vec"], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=["log_visits", "log_visitors", "log_price", "price_missing", "market_vec", "zip_vec"],
        outputCol="features",
    )
    # The L1 penalty drops features without a clear effect, so data without any stays at the mean rate.
    model = LogisticRegression(
        featuresCol="features", labelCol="received_offer", maxIter=50, regParam=0.02, elasticNetParam=1.0
    )
    return Pipeline(stages=[indexer, encoder, assembler, model])


def score_offer_propensity(homes: DataFrame, offers: DataFrame, visits: DataFrame) -> DataFrame:
    """Train on non-hold-out homes and return every listed home with its offer probability."""
    # Written once: training iterates over the features many times, and scoring starts from them too.
    features = stored(offer_features(homes, offers, visits), "offer_features")
    return _scored(offer_propensity_pipeline().fit(features.where(~F.col("is_holdout"))), features)


def score_by_past_homes(past: DataFrame, current: DataFrame) -> DataFrame:
    """Offer probabilities by the outcomes of past homes, which are final.

    ``past`` and ``current`` hold the rows of :func:`offer_features`. Returns the current
    homes and the past ones that were held out of the training, told apart by ``is_past``.
    """
    past = stored(past, "past_offer_features")
    fitted = offer_propensity_pipeline().fit(past.where(~F.col("is_holdout")))
    held_out = past.where("is_holdout").withColumn("is_past", F.lit(True))
    return _scored(fitted, held_out.unionByName(current.withColumn("is_past", F.lit(False))), "is_past").drop("is_holdout")


def _scored(fitted: PipelineModel, features: DataFrame, *more: str) -> DataFrame:
    return fitted.transform(features).select(
        "home_id",
        "list_date",
        *COHORT,
        "zip_code",
        "list_price",
        "first_week_visits",
        "first_week_visitors",
        "received_offer",
        vector_to_array("probability")[1].alias("offer_probability"),
        "is_holdout",
        *more,
    )
