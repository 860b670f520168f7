"""Declared schemas and the fixed vocabulary of the domain.

Schemas are always declared, never inferred, so a malformed file fails loudly instead of
silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five raw counts of the daily activity feed, in feed order.
MEASURES: tuple[str, ...] = (
    "mls_listings",
    "mls_contracts",
    "od_listings",
    "od_contracts",
    "od_home_visits",
)

# Segment dimensions of the feed.
DIMENSIONS: tuple[str, ...] = ("price_band", "zip_code")

# Key of one feed row.
FEED_KEY: tuple[str, ...] = ("date", "price_band", "zip_code")

# The seven company-versus-market ratios, in display order.
METRICS: tuple[str, ...] = (
    "mls_contract_to_listing_ratio",
    "od_contract_to_listing_ratio",
    "contract_conversion_vs_market",
    "listings_od_market_share",
    "contracts_od_market_share",
    "visits_to_listings_ratio",
    "visits_to_contracts_ratio",
)

# Named metric groups shown as one chart each, in display order.
METRIC_GROUPS: dict[str, tuple[str, ...]] = {
    "Contract to Listing Ratios": (
        "mls_contract_to_listing_ratio",
        "od_contract_to_listing_ratio",
    ),
    "Contract Conversion vs Market": ("contract_conversion_vs_market",),
    "Listings Market Share": ("listings_od_market_share",),
    "Contracts Market Share": ("contracts_od_market_share",),
    "Visits to Listings Ratio": ("visits_to_listings_ratio",),
    "Visits to Contracts Ratio": ("visits_to_contracts_ratio",),
}

DEFAULT_METRIC_GROUP = "Contract to Listing Ratios"

# Decimal places of a printed value label per metric: three for rates and shares,
# one for the visit ratios.
LABEL_DECIMALS: dict[str, int] = {
    "mls_contract_to_listing_ratio": 3,
    "od_contract_to_listing_ratio": 3,
    "contract_conversion_vs_market": 3,
    "listings_od_market_share": 3,
    "contracts_od_market_share": 3,
    "visits_to_listings_ratio": 1,
    "visits_to_contracts_ratio": 1,
}

RAW_MARKET_DAILY = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("price_band", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("mls_listings", T.StringType()),
        T.StructField("mls_contracts", T.StringType()),
        T.StructField("od_listings", T.StringType()),
        T.StructField("od_contracts", T.StringType()),
        T.StructField("od_home_visits", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

MARKET_DAILY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("price_band", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("mls_listings", T.LongType()),
        T.StructField("mls_contracts", T.LongType()),
        T.StructField("od_listings", T.LongType()),
        T.StructField("od_contracts", T.LongType()),
        T.StructField("od_home_visits", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

HOMES = T.StructType(
    [
        T.StructField("home_id", T.LongType()),
        T.StructField("list_date", T.DateType()),
        T.StructField("market_name", T.StringType()),
        T.StructField("home_state", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("list_price", T.LongType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

LISTING_OFFERS = T.StructType(
    [
        T.StructField("offer_id", T.LongType()),
        T.StructField("home_id", T.LongType()),
        T.StructField("offer_at", T.TimestampNTZType()),
        T.StructField("offer_price", T.LongType()),
        T.StructField("offer_status", T.StringType()),
    ]
)

HOME_VISITS = T.StructType(
    [
        T.StructField("visit_id", T.LongType()),
        T.StructField("home_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("visited_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

# Landing tables by name, as stored.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "market_daily": RAW_MARKET_DAILY,
    "homes": HOMES,
    "listing_offers": LISTING_OFFERS,
    "home_visits": HOME_VISITS,
    "past_homes": HOMES,
    "past_offers": LISTING_OFFERS,
    "past_visits": HOME_VISITS,
}
