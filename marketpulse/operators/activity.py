"""Listing activity over time: visit volume by channel and time to first offer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.periods import period_columns
from marketpulse.operators.cohorts import COHORT, cohort_order, listed_home_cohorts
from marketpulse.operators.profiling import exact_quantiles
from marketpulse.sources.sinks import stored


def monthly_visits_by_channel(visits: DataFrame) -> DataFrame:
    """Distinct visits and distinct non-null visitors per visit month and channel.

    Redelivered copies count once. A null channel is a group of its own.
    """
    start, label = period_columns(F.to_date("visited_at"), "monthly")
    return (
        visits.select(start, label, "channel", "visit_id", "customer_id")
        .groupBy("period_start", "period", "channel")
        .agg(
            F.count_distinct("visit_id").alias("visits"),
            F.count_distinct("customer_id").alias("visitors"),
        )
        .orderBy("period_start", F.col("channel").asc_nulls_first())
    )


def cohort_days_to_first_offer(homes: DataFrame, offers: DataFrame) -> DataFrame:
    """Per listing cohort: homes with an offer on or after their list date, and the median
    and mean whole days from list date to the first such offer.

    Offers are first reduced to distinct ``(home_id, offer day)`` pairs, so a home with many
    offers on one day contributes one row to the join.
    """
    listed = (
        listed_home_cohorts(homes)
        .where(F.col("home_id").isNotNull())
        .select("home_id", "list_date", *COHORT)
        .distinct()
    )
    offer_days = (
        offers.where(F.col("home_id").isNotNull())
        .select("home_id", F.to_date("offer_at").alias("offer_date"))
        .distinct()
    )
    first = (
        listed.join(offer_days, "home_id")
        .where(F.col("offer_date") >= F.col("list_date"))
        .groupBy("home_id", "list_date", *COHORT)
        .agg(F.min("offer_date").alias("first_offer_date"))
        .withColumn("days", F.datediff("first_offer_date", "list_date").cast("double"))
    )
    return (
        first.groupBy(*COHORT)
        .agg(
            F.count(F.lit(1)).alias("homes_with_offer"),
            F.percentile("days", F.lit(0.5)).alias("median_days_to_first_offer"),
            F.avg("days").alias("mean_days_to_first_offer"),
        )
        .orderBy(*cohort_order())
    )


def accepted_offer_to_list_price(homes: DataFrame, offers: DataFrame) -> DataFrame:
    """Accepted offers, and the mean and median of offer over list price, per month and market.

    An offer is compared with every distinct market and list price stored for its home.
    """
    accepted = offers.where((F.col("offer_status") == "accepted") & F.col("offer_price").isNotNull())
    accepted = accepted.select("offer_id", "home_id", F.date_format("offer_at", "yyyy-MM").alias("offer_month"), "offer_price").distinct()
    listed = homes.where(F.col("list_date").isNotNull() & (F.col("list_price") > 0)).select("home_id", "market_name", "list_price").distinct()
    group = F.struct("offer_month", "market_name").alias("group")
    pairs = stored(
        accepted.join(listed, "home_id").select("offer_id", "offer_month", "market_name", (F.col("offer_price") / F.col("list_price")).alias("ratio")),
        "price_ratios",
    )
    means = pairs.groupBy(group).agg(F.count_distinct("offer_id").alias("accepted_offers"), F.avg("ratio").alias("mean_price_ratio"))
    medians = exact_quantiles(pairs, ["ratio"], [0.5], by=["offer_month", "market_name"])
    medians = medians.select(group, F.get("quantiles", F.lit(0)).alias("median_price_ratio"))
    return means.join(medians, "group").select("group.*", "accepted_offers", "mean_price_ratio", "median_price_ratio")


def visit_feed_reconciliation(clean: DataFrame, homes: DataFrame, visits: DataFrame) -> DataFrame:
    """Visits reported in the feed and distinct visit events per month and zip code.

    A visit counts for every zip code under which its home was listed by the day of the
    visit. Homes are reduced to their first list date per zip before the join.
    """
    month = lambda c: F.trunc(c, "month").alias("period_start")
    feed = clean.where(F.col("zip_code").isNotNull()).groupBy(month("date"), "zip_code").agg(
        F.coalesce(F.sum(F.col("od_home_visits").cast("double")), F.lit(0.0)).alias("feed_visits")
    )
    listed = homes.where(F.col("list_date").isNotNull() & F.col("zip_code").isNotNull() & F.col("home_id").isNotNull())
    listed = listed.groupBy("home_id", "zip_code").agg(F.min("list_date").alias("first_listed"))
    events = (
        visits.select("visit_id", "home_id", F.to_date("visited_at").alias("day"))
        .join(listed, "home_id")
        .where(F.col("first_listed") <= F.col("day"))
        .groupBy(month("day"), "zip_code")
        .agg(F.count_distinct("visit_id").alias("event_visits"))
    )
    both = feed.join(events, ["period_start", "zip_code"], "full").fillna(0, ["feed_visits", "event_visits"])
    return both.select(
        "period_start",
        F.date_format("period_start", "yyyy-MM").alias("period"),
        "zip_code",
        "feed_visits",
        "event_visits",
        F.when(F.col("feed_visits") != 0, F.col("event_visits") / F.col("feed_visits")).alias("events_per_reported_visit"),
    )
