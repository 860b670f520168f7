"""Listing cohorts: homes listed per month and market, offers and first-week visitors.

A listed row is a ``homes`` row with a non-null ``list_date`` ("ever listed", whatever the
current state). Its cohort is ``(listing_month, market_name)``: the ``yyyy-MM`` of the list
date and the market name exactly as stored; a null market is a cohort of its own.
Repeated rows and null ids are kept where a count is over rows.

Scaling notes: repeated rows are collapsed by partial aggregation before any join, offer
and visit tables are reduced to one row per home before they meet the homes table, and
joins are left to adaptive execution (which splits skewed home ids). Nothing is broadcast
that grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.periods import month_label

COHORT: tuple[str, str] = ("listing_month", "market_name")
FIRST_WEEK_DAYS = 7


def cohort_order() -> list[Column]:
    """Ascending month, then market, null market first."""
    return [F.col("listing_month").asc_nulls_first(), F.col("market_name").asc_nulls_first()]


def listed_home_cohorts(homes: DataFrame, state: str | None = None) -> DataFrame:
    """Every listed row, repeats kept: ``home_id, list_date, listing_month, market_name``.

    ``state`` optionally keeps only rows whose ``home_state`` equals it exactly.
    """
    rows = homes.where(F.col("list_date").isNotNull())
    if state is not None:
        rows = rows.where(F.col("home_state") == F.lit(state))
    return rows.select(
        "home_id",
        "list_date",
        month_label("list_date").alias("listing_month"),
        "market_name",
    )


def monthly_listed_homes(homes: DataFrame, state: str | None = None) -> DataFrame:
    """Listed rows with a non-null id per cohort; a repeated row counts each time."""
    return (
        listed_home_cohorts(homes, state)
        .groupBy(*COHORT)
        .agg(F.count("home_id").alias("total_listed_homes"))
        .orderBy(*cohort_order())
    )


def offered_home_ids(offers: DataFrame) -> DataFrame:
    """Distinct non-null home ids that received any offer."""
    return offers.where(F.col("home_id").isNotNull()).select("home_id").distinct()


def listed_groups(homes: DataFrame) -> DataFrame:
    """Listed rows collapsed to distinct ``(home_id, list_date, cohort)`` with a row count."""
    return (
        listed_home_cohorts(homes)
        .groupBy("home_id", "list_date", *COHORT)
        .agg(F.count(F.lit(1)).alias("listed_rows"))
    )


def _with_offer_flag(groups: DataFrame, offers: DataFrame) -> DataFrame:
    flagged = offered_home_ids(offers).withColumn("has_offer", F.lit(1))
    return groups.join(flagged, "home_id", "left").withColumn(
        "has_offer", F.coalesce(F.col("has_offer"), F.lit(0))
    )


def percentage(flagged_rows: Column, all_rows: Column) -> Column:
    return (flagged_rows.cast("double") * F.lit(100.0) / all_rows.cast("double")).alias("offer_percentage")


def monthly_offer_percentage(homes: DataFrame, offers: DataFrame) -> DataFrame:
    """Percentage of a cohort's listed rows (null ids included) whose home got an offer."""
    flagged = _with_offer_flag(listed_groups(homes), offers)
    return (
        flagged.groupBy(*COHORT)
        .agg(percentage(F.sum(F.col("listed_rows") * F.col("has_offer")), F.sum("listed_rows")))
        .orderBy(*cohort_order())
    )


def cohort_homes_with_offers(homes: DataFrame, offers: DataFrame) -> DataFrame:
    """Distinct ``(home_id, listing_month, market_name)`` of listed homes with an offer."""
    listed = (
        listed_home_cohorts(homes)
        .where(F.col("home_id").isNotNull())
        .select("home_id", *COHORT)
        .distinct()
    )
    return listed.join(offered_home_ids(offers), "home_id", "left_semi")


def offers_by_cohort(homes: DataFrame, offers: DataFrame) -> DataFrame:
    """Distinct offers and offered homes per cohort.

    Offers are first counted per home (one row per home), then joined to the distinct
    listed homes of each cohort: a home with many offers never fans out.
    """
    per_home = (
        offers.where(F.col("home_id").isNotNull())
        .groupBy("home_id")
        .agg(F.count_distinct("offer_id").alias("offers"))
    )
    listed = (
        listed_home_cohorts(homes)
        .where(F.col("home_id").isNotNull())
        .select("home_id", *COHORT)
        .distinct()
    )
    return listed.join(per_home, "home_id").groupBy(*COHORT).agg(
        F.sum("offers").cast("bigint").alias("offers"),
        F.count(F.lit(1)).alias("homes_with_offers"),
    )


def first_week_windows(homes: DataFrame) -> DataFrame:
    """Distinct listed ``(home_id, cohort, list_date)`` with the first-week window.

    The window runs from the list date at 00:00:00 to seven days later at 00:00:00,
    both ends included.
    """
    return (
        listed_home_cohorts(homes)
        .where(F.col("home_id").isNotNull())
        .select("home_id", "list_date", *COHORT)
        .distinct()
        .withColumn("window_start", F.col("list_date").cast("timestamp_ntz"))
        .withColumn("window_end", F.col("window_start") + F.make_dt_interval(F.lit(FIRST_WEEK_DAYS)))
    )


def first_week_visits(homes: DataFrame, visits: DataFrame) -> DataFrame:
    """Visits inside a listed home's first week, tagged with the home's cohort."""
    windows = first_week_windows(homes)
    v = visits.where(F.col("home_id").isNotNull()).select(
        "home_id", "visit_id", "customer_id", "visited_at"
    )
    cond = (
        (windows["home_id"] == v["home_id"])
        & (v["visited_at"] >= windows["window_start"])
        & (v["visited_at"] <= windows["window_end"])
    )
    return windows.join(v, cond).select(
        windows["home_id"], windows["list_date"], *[windows[c] for c in COHORT],
        v["visit_id"], v["customer_id"], v["visited_at"],
    )


def first_week_visitors_per_home(homes: DataFrame, visits: DataFrame) -> DataFrame:
    """Distinct non-null visitors in the first week of each listed home with a visit there."""
    return (
        first_week_visits(homes, visits)
        .groupBy("home_id", *COHORT)
        .agg(F.count_distinct("customer_id").alias("unique_visitors_7_days"))
    )


def first_week_unique_visitors(homes: DataFrame, visits: DataFrame) -> DataFrame:
    """Mean first-week distinct visitors per cohort, over homes visited in their first week."""
    return (
        first_week_visitors_per_home(homes, visits)
        .groupBy(*COHORT)
        .agg(F.avg("unique_visitors_7_days").alias("avg_unique_visitors_first_7_days"))
        .orderBy(*cohort_order())
    )


def returning_first_week_visitors(homes: DataFrame, visits: DataFrame) -> DataFrame:
    """How many first-week visitors of each cohort come back to its homes after their first week.

    A customer returns with a visit to any home of the cohort that is past that home's first
    week and later than the customer's own first first-week visit. One aggregation per cohort
    and customer finds both moments, so repeated rows change nothing. The windows, far fewer
    than the visits, are hashed: a task needn't sort its visits while it aggregates them.
    """
    windows = first_week_windows(homes).select("home_id", "window_start", "window_end", *COHORT)
    known = visits.where("home_id is not null and customer_id is not null").select("home_id", "customer_id", "visited_at")
    since_listed = known.join(windows.hint("shuffle_hash"), "home_id").where(F.col("visited_at") >= F.col("window_start"))
    in_window = F.col("visited_at") <= F.col("window_end")
    customers = since_listed.groupBy(*COHORT, "customer_id").agg(
        F.min(F.when(in_window, F.col("visited_at"))).alias("first_visit"),
        F.max(F.when(~in_window, F.col("visited_at"))).alias("last_return"),
    )
    return (
        customers.where("first_visit is not null")
        .groupBy(*COHORT)
        .agg(
            F.count("*").alias("first_week_visitors"),
            F.count_if(F.col("last_return") > F.col("first_visit")).alias("returning_visitors"),
        )
        .withColumn("returning_share", F.col("returning_visitors") / F.col("first_week_visitors"))
    )


def visitor_sketches(homes: DataFrame, visits: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Sketches of each cohort's visitors: ``listing_month, market_name, first_week, later``.

    ``first_week`` holds the customers who came in a home's first week, ``later`` those who
    came to a home past its first week. The sketches are small, can be stored, and answer how
    many customers any sets of cohorts share.
    """
    windows = first_week_windows(homes).select("home_id", "window_start", "window_end", *COHORT)
    known = visits.where("home_id is not null and customer_id is not null").select("home_id", "customer_id", "visited_at")
    since_listed = known.join(windows, "home_id").where(F.col("visited_at") >= F.col("window_start"))
    in_window = F.col("visited_at") <= F.col("window_end")
    return since_listed.groupBy(*COHORT).agg(
        F.theta_sketch_agg(F.when(in_window, F.col("customer_id")), lg_entries).alias("first_week"),
        F.theta_sketch_agg(F.when(~in_window, F.col("customer_id")), lg_entries).alias("later"),
    )


def approx_visitor_retention(sketches: DataFrame) -> DataFrame:
    """How many first-week visitors of each cohort also come past a home's first week.

    Unlike :func:`returning_first_week_visitors` the order of a customer's visits to different
    homes does not matter. Counts are exact up to some ten thousand customers a cohort and off
    by about 1 % beyond.
    """
    visitors = F.theta_sketch_estimate("first_week")
    both = F.theta_sketch_estimate(F.theta_intersection("first_week", "later"))
    return sketches.where(visitors > 0).select(
        *COHORT, visitors.alias("first_week_visitors"), both.alias("retained_visitors"), (both / visitors).alias("retained_share")
    )


def approx_first_week_unique_visitors(
    homes: DataFrame, visits: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Like :func:`first_week_unique_visitors` with mergeable distinct-count sketches.

    Each home's visitors go into an HLL sketch (exact while small), so the per-home step
    needs no shuffle of distinct customer ids.
    """
    per_home = (
        first_week_visits(homes, visits)
        .groupBy("home_id", *COHORT)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("visitors"))
    )
    return (
        per_home.groupBy(*COHORT)
        .agg(F.avg("visitors").alias("avg_unique_visitors_first_7_days"))
        .orderBy(*cohort_order())
    )


def approx_distinct_visitors_by_cohort(
    homes: DataFrame, visits: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Approximate distinct visitors and exact distinct visits per cohort, any visit time.

    Visits are first reduced per home: an HLL sketch of customers and the number of
    distinct visit ids (visit ids belong to one home). Per-home sketches are then merged
    per cohort, so the hot shared-showing customer never concentrates in one task.
    """
    per_home = (
        visits.where(F.col("home_id").isNotNull())
        .groupBy("home_id")
        .agg(
            F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch"),
            F.count_distinct("visit_id").alias("visits"),
        )
    )
    listed = (
        listed_home_cohorts(homes)
        .where(F.col("home_id").isNotNull())
        .select("home_id", *COHORT)
        .distinct()
    )
    return (
        listed.join(per_home, "home_id")
        .groupBy(*COHORT)
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("visitors"),
            F.sum("visits").cast("bigint").alias("visits"),
        )
    )


def offer_rate_by_early_visits(homes: DataFrame, offers: DataFrame, visits: DataFrame) -> DataFrame:
    """Offer percentage per cohort split by whether the home had a first-week visit."""
    early = (
        first_week_visits(homes, visits)
        .select("home_id", "list_date")
        .distinct()
        .withColumn("early_visited", F.lit(True))
    )
    groups = listed_groups(homes).join(early, ["home_id", "list_date"], "left").withColumn(
        "early_visited", F.coalesce(F.col("early_visited"), F.lit(False))
    )
    flagged = _with_offer_flag(groups, offers)
    return flagged.groupBy(*COHORT, "early_visited").agg(
        F.sum("listed_rows").cast("bigint").alias("listed_rows"),
        percentage(F.sum(F.col("listed_rows") * F.col("has_offer")), F.sum("listed_rows")),
    )


def cohort_scorecard(homes: DataFrame, offers: DataFrame, visits: DataFrame) -> DataFrame:
    """Homes listed, offer percentage and first-week visitors per cohort, in one row."""
    flagged = _with_offer_flag(listed_groups(homes), offers)
    base = flagged.groupBy(*COHORT).agg(
        F.sum(F.when(F.col("home_id").isNotNull(), F.col("listed_rows")).otherwise(0))
        .cast("bigint")
        .alias("total_listed_homes"),
        percentage(F.sum(F.col("listed_rows") * F.col("has_offer")), F.sum("listed_rows")),
    )
    visitors = (
        first_week_visitors_per_home(homes, visits)
        .groupBy(*COHORT)
        .agg(F.avg("unique_visitors_7_days").alias("avg_unique_visitors_first_7_days"))
    )
    cond = (base["listing_month"] == visitors["listing_month"]) & (
        base["market_name"].eqNullSafe(visitors["market_name"])
    )
    return (
        base.join(visitors, cond, "left")
        .select(
            base["listing_month"],
            base["market_name"],
            "total_listed_homes",
            "offer_percentage",
            "avg_unique_visitors_first_7_days",
        )
        .orderBy(*cohort_order())
    )
