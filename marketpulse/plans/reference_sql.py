"""Reference SQL (DuckDB dialect) stating what each job returns.

Every statement runs over the landing tables registered as views under their own names
(``market_daily``, ``homes``, ``listing_offers``, ``home_visits``) and is written
independently of the Spark code: window functions with ``QUALIFY`` instead of grouped
``max_by``, ``IN`` subqueries instead of semi joins, explicit ``CASE`` arithmetic for
IEEE division. The tests run both and compare the rows.
"""

from __future__ import annotations

_MEASURES = ("mls_listings", "mls_contracts", "od_listings", "od_contracts", "od_home_visits")


def _count_text(c: str) -> str:
    return f"regexp_replace(replace({c}, ',', ''), '^\\s+|\\s+$', '', 'g')"


def _count_ok(c: str) -> str:
    t = _count_text(c)
    return f"({c} IS NULL OR {t} = '' OR (regexp_full_match({t}, '[0-9]+') AND TRY_CAST({t} AS BIGINT) IS NOT NULL))"


def _ratio(n: str, d: str) -> str:
    return (
        f"CASE WHEN ({n}) IS NULL OR ({d}) IS NULL THEN NULL "
        f"WHEN ({d}) = 0 THEN CASE WHEN ({n}) > 0 THEN 'Infinity'::DOUBLE WHEN ({n}) < 0 THEN '-Infinity'::DOUBLE END "
        f"WHEN isnan(({n})::DOUBLE / ({d})::DOUBLE) THEN NULL "
        f"ELSE ({n})::DOUBLE / ({d})::DOUBLE END"
    )


_DATE_BAD = (
    "date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "OR try_strptime(date, '%Y-%m-%d') IS NULL"
)

_REASON = (
    f"CASE WHEN {_DATE_BAD} THEN 'date' "
    + " ".join(f"WHEN NOT {_count_ok(m)} THEN 'count:{m}'" for m in _MEASURES)
    + " END"
)

_PARSED_COLUMNS = ", ".join(
    ["CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date", "price_band", "zip_code"]
    + [f"TRY_CAST(NULLIF({_count_text(m)}, '') AS BIGINT) AS {m}" for m in _MEASURES]
    + ["received_at"]
)

# Valid raw rows parsed, then the latest arrival per key (ties: the largest counts, nulls last).
CLEAN_CTE = f"""
checked AS (SELECT *, {_REASON} AS reason FROM market_daily),
valid AS (SELECT {_PARSED_COLUMNS} FROM checked WHERE reason IS NULL),
clean AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY date, price_band, zip_code
        ORDER BY received_at DESC, mls_listings DESC NULLS LAST, mls_contracts DESC NULLS LAST,
                 od_listings DESC NULLS LAST, od_contracts DESC NULLS LAST, od_home_visits DESC NULLS LAST
    ) = 1
)"""

LOAD_MARKET_DAILY_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

MARKET_DAILY_REJECTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT date, price_band, zip_code, mls_listings, mls_contracts, od_listings, od_contracts,
       od_home_visits, received_at, reason
FROM checked WHERE reason IS NOT NULL"""

MARKET_DAILY_RESTATEMENTS_SQL = f"""
WITH {CLEAN_CTE},
versions AS (
    SELECT DISTINCT date AS raw_date, price_band, zip_code, mls_listings AS raw_listings,
           mls_contracts, od_listings, od_contracts, od_home_visits, received_at
    FROM checked WHERE reason IS NULL
),
parsed AS (
    SELECT CAST(strptime(raw_date, '%Y-%m-%d') AS DATE) AS date, price_band, zip_code,
           TRY_CAST(NULLIF({_count_text('raw_listings')}, '') AS BIGINT) AS mls_listings, received_at
    FROM versions
)
SELECT date, price_band, zip_code, count(*) AS versions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       list(mls_listings ORDER BY received_at ASC, mls_listings ASC NULLS FIRST)[1] AS mls_listings_first,
       list(mls_listings ORDER BY received_at DESC, mls_listings DESC NULLS LAST)[1] AS mls_listings_last
FROM parsed GROUP BY date, price_band, zip_code HAVING count(*) >= 2"""


def _daily_totals_cte(by: tuple[str, ...], where: str = "TRUE") -> str:
    keys = ", ".join(("date",) + by)
    not_null = " AND ".join(f"{b} IS NOT NULL" for b in by) or "TRUE"
    sums = ", ".join(f"CAST(coalesce(sum({m}), 0) AS BIGINT) AS {m}" for m in _MEASURES)
    return f"""
totals AS (
    SELECT {keys}, {sums} FROM clean WHERE {not_null} AND ({where}) GROUP BY {keys}
),
rates AS (
    SELECT *,
        {_ratio('mls_contracts', 'mls_listings')} AS mls_contract_to_listing_ratio,
        {_ratio('od_contracts', 'od_listings')} AS od_contract_to_listing_ratio,
        {_ratio('od_listings', 'mls_listings')} AS listings_od_market_share,
        {_ratio('od_contracts', 'mls_contracts')} AS contracts_od_market_share,
        {_ratio('od_home_visits', 'od_listings')} AS visits_to_listings_ratio,
        {_ratio('od_home_visits', 'od_contracts')} AS visits_to_contracts_ratio
    FROM totals
),
daily AS (
    SELECT *, {_ratio('od_contract_to_listing_ratio', 'mls_contract_to_listing_ratio')} AS contract_conversion_vs_market
    FROM rates
)"""


_METRICS = (
    "mls_contract_to_listing_ratio",
    "od_contract_to_listing_ratio",
    "contract_conversion_vs_market",
    "listings_od_market_share",
    "contracts_od_market_share",
    "visits_to_listings_ratio",
    "visits_to_contracts_ratio",
)

_PERIOD = {
    "daily": ("date", "strftime(date, '%Y-%m-%d')"),
    "weekly": (
        "CAST(date_trunc('week', date) AS DATE)",
        "strftime(CAST(date_trunc('week', date) AS DATE), '%Y-%m-%d') || '/' || "
        "strftime(CAST(date_trunc('week', date) AS DATE) + 6, '%Y-%m-%d')",
    ),
    "monthly": ("CAST(date_trunc('month', date) AS DATE)", "strftime(date, '%Y-%m')"),
}


def _trend_sql(
    by: tuple[str, ...] = (),
    grain: str = "monthly",
    metrics: tuple[str, ...] = _METRICS,
    align: bool = False,
    where: str = "TRUE",
) -> str:
    start, label = _PERIOD[grain]
    source = "daily"
    extra = ""
    if by and align:
        seg = "(" + ", ".join(by) + ")"
        extra = f""",
aligned AS (
    SELECT * FROM daily
    WHERE date IN (
        SELECT date FROM daily GROUP BY date
        HAVING count(*) = (SELECT count(DISTINCT {seg}) FROM daily)
    )
)"""
        source = "aligned"
    by_sel = "".join(f", {b}" for b in by)
    if grain == "daily":
        body = f"SELECT {start} AS period_start, {label} AS period{by_sel}, {', '.join(metrics)} FROM {source}"
    else:
        avgs = ", ".join(f"avg({m}) AS {m}" for m in metrics)
        body = (
            f"SELECT {start} AS period_start, {label} AS period{by_sel}, {avgs} FROM {source} "
            f"GROUP BY ALL"
        )
    return f"WITH {CLEAN_CTE},{_daily_totals_cte(by, where)}{extra}\n{body}"


DASHBOARD_DEFAULT_TREND_SQL = _trend_sql(metrics=_METRICS[:2])
PERFORMANCE_TREND_MONTHLY_SQL = _trend_sql(grain="monthly")
PERFORMANCE_TREND_WEEKLY_SQL = _trend_sql(grain="weekly")
PERFORMANCE_TREND_DAILY_SQL = _trend_sql(grain="daily")
PERFORMANCE_TREND_BY_BAND_MONTHLY_SQL = _trend_sql(("price_band",), "monthly", align=True)
PERFORMANCE_TREND_BY_SELECTED_ZIPS_WEEKLY_SQL = _trend_sql(
    ("zip_code",), "weekly", align=True, where="zip_code IN ('10000', '17919', '25838')"
)
PERFORMANCE_TREND_BY_ZIP_MONTHLY_SQL = _trend_sql(("zip_code",), "monthly")
PERFORMANCE_TREND_BY_BAND_ZIP_MONTHLY_SQL = _trend_sql(("price_band", "zip_code"), "monthly")

DAILY_METRICS_SQL = f"""
WITH {CLEAN_CTE},
totals AS (
    SELECT date, price_band, zip_code,
           {", ".join(f"coalesce({m}, 0) AS {m}" for m in _MEASURES)}
    FROM clean
)
SELECT date, price_band, zip_code, {", ".join(_MEASURES)},
    {_ratio('mls_contracts', 'mls_listings')} AS mls_contract_to_listing_ratio,
    {_ratio('od_contracts', 'od_listings')} AS od_contract_to_listing_ratio,
    {_ratio(_ratio('od_contracts', 'od_listings'), _ratio('mls_contracts', 'mls_listings'))} AS contract_conversion_vs_market,
    {_ratio('od_listings', 'mls_listings')} AS listings_od_market_share,
    {_ratio('od_contracts', 'mls_contracts')} AS contracts_od_market_share,
    {_ratio('od_home_visits', 'od_listings')} AS visits_to_listings_ratio,
    {_ratio('od_home_visits', 'od_contracts')} AS visits_to_contracts_ratio
FROM totals"""


def _measure_trend_sql(by: tuple[str, ...], grain: str) -> str:
    start, label = _PERIOD[grain]
    not_null = " AND ".join(f"{b} IS NOT NULL" for b in by) or "TRUE"
    by_sel = "".join(f", {b}" for b in by)
    series = {0: "measure", 1: by[0] if by else "", 2: " || ' - ' || ".join(by)}[len(by)]
    parts = []
    for m in _MEASURES:
        value = f"CAST({m} AS DOUBLE)" if grain == "daily" else f"avg({m})"
        group = "" if grain == "daily" else " GROUP BY ALL"
        parts.append(
            f"SELECT {start} AS period_start, {label} AS period{by_sel}, '{m}' AS measure, {value} AS value "
            f"FROM clean WHERE {not_null}{group}"
        )
    union = "\nUNION ALL\n".join(parts)
    return (
        f"WITH {CLEAN_CTE},\nlong AS ({union})\n"
        f"SELECT period_start, period{by_sel}, measure, {series} AS series, value FROM long"
    )


MEASURE_TREND_MONTHLY_SQL = _measure_trend_sql((), "monthly")
MEASURE_TREND_WEEKLY_BY_BAND_SQL = _measure_trend_sql(("price_band",), "weekly")
MEASURE_TREND_MONTHLY_BY_ZIP_SQL = _measure_trend_sql(("zip_code",), "monthly")
MEASURE_TREND_DAILY_BY_BAND_ZIP_SQL = _measure_trend_sql(("price_band", "zip_code"), "daily")

EXPLORE_ROWS_SQL = f"""
WITH {CLEAN_CTE}
SELECT * FROM clean
WHERE zip_code IN ('10000', '17919', '25838')
  AND date BETWEEN DATE '2022-03-01' AND DATE '2023-06-30'
  AND od_listings BETWEEN 10 AND 200
  AND mls_listings IS NOT NULL AND mls_contracts IS NOT NULL
  AND od_contracts IS NOT NULL AND od_home_visits IS NOT NULL"""


def _summary_part(name: str, expr: str, with_std: bool) -> str:
    std = f"stddev_samp({expr})" if with_std else "CAST(NULL AS DOUBLE)"
    return (
        f"SELECT '{name}' AS column_name, count({expr}) AS count, avg({expr}) AS mean, {std} AS std, "
        f"min({expr}) AS min, quantile_cont({expr}, 0.25) AS p25, quantile_cont({expr}, 0.5) AS p50, "
        f"quantile_cont({expr}, 0.75) AS p75, max({expr}) AS max FROM explored"
    )


SUMMARY_STATISTICS_SQL = (
    "WITH explored AS (" + EXPLORE_ROWS_SQL + ")\n"
    + "\nUNION ALL\n".join(
        [_summary_part("date", "CAST(date - DATE '1970-01-01' AS DOUBLE)", False)]
        + [_summary_part(m, f"CAST({m} AS DOUBLE)", True) for m in _MEASURES]
    )
)

DIMENSION_VALUES_SQL = f"""
WITH {CLEAN_CTE}
SELECT DISTINCT 'price_band' AS dimension, price_band AS value FROM clean WHERE price_band IS NOT NULL
UNION ALL
SELECT DISTINCT 'zip_code' AS dimension, zip_code AS value FROM clean WHERE zip_code IS NOT NULL"""

DATE_BOUNDS_SQL = f"WITH {CLEAN_CTE} SELECT min(date) AS min_date, max(date) AS max_date FROM clean"

MEASURE_BOUNDS_SQL = f"WITH {CLEAN_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, CAST(min({m}) AS DOUBLE) AS min_value, CAST(max({m}) AS DOUBLE) AS max_value FROM clean"
    for m in _MEASURES
)

SEGMENT_GRID_SQL = f"""
WITH {CLEAN_CTE}
SELECT b.price_band, z.zip_code
FROM (SELECT DISTINCT price_band FROM clean WHERE price_band IS NOT NULL) b
CROSS JOIN (SELECT DISTINCT zip_code FROM clean WHERE zip_code IS NOT NULL) z"""

MISSING_SEGMENT_DAYS_SQL = f"""
WITH {CLEAN_CTE},
days AS (
    SELECT CAST(d AS DATE) AS date
    FROM (SELECT min(date) AS lo, max(date) AS hi FROM clean) b,
         generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
),
grid AS (
    SELECT days.date, b.price_band, z.zip_code FROM days
    CROSS JOIN (SELECT DISTINCT price_band FROM clean WHERE price_band IS NOT NULL) b
    CROSS JOIN (SELECT DISTINCT zip_code FROM clean WHERE zip_code IS NOT NULL) z
)
SELECT * FROM grid
EXCEPT
SELECT date, price_band, zip_code FROM clean"""

COMMON_SEGMENT_DATES_SQL = f"""
WITH {CLEAN_CTE}
SELECT date FROM clean WHERE zip_code IS NOT NULL GROUP BY date
HAVING count(DISTINCT zip_code) = (SELECT count(DISTINCT zip_code) FROM clean)"""

# ---------------------------------------------------------------------------------------
# Listing cohorts

_LISTED_CTE = """
listed AS (
    SELECT home_id, list_date, strftime(list_date, '%Y-%m') AS listing_month, market_name, home_state
    FROM homes WHERE list_date IS NOT NULL
)"""

LISTED_HOME_COHORTS_SQL = f"WITH {_LISTED_CTE} SELECT home_id, list_date, listing_month, market_name FROM listed"

MONTHLY_LISTED_HOMES_SQL = f"""
WITH {_LISTED_CTE}
SELECT listing_month, market_name, count(home_id) AS total_listed_homes
FROM listed GROUP BY listing_month, market_name"""

MONTHLY_CURRENTLY_LISTED_HOMES_SQL = f"""
WITH {_LISTED_CTE}
SELECT listing_month, market_name, count(home_id) AS total_listed_homes
FROM listed WHERE home_state = 'listed' GROUP BY listing_month, market_name"""

MONTHLY_OFFER_PERCENTAGE_SQL = f"""
WITH {_LISTED_CTE}
SELECT listing_month, market_name,
       100.0 * sum(CASE WHEN home_id IN (SELECT home_id FROM listing_offers WHERE home_id IS NOT NULL) THEN 1 ELSE 0 END)
       / count(*) AS offer_percentage
FROM listed GROUP BY listing_month, market_name"""

COHORT_HOMES_WITH_OFFERS_SQL = f"""
WITH {_LISTED_CTE}
SELECT DISTINCT l.home_id, l.listing_month, l.market_name
FROM listed l JOIN listing_offers o ON o.home_id = l.home_id"""

OFFERS_BY_COHORT_SQL = f"""
WITH {_LISTED_CTE}
SELECT l.listing_month, l.market_name, count(DISTINCT o.offer_id) AS offers,
       count(DISTINCT o.home_id) AS homes_with_offers
FROM (SELECT DISTINCT home_id, listing_month, market_name FROM listed) l
JOIN listing_offers o ON o.home_id = l.home_id
GROUP BY l.listing_month, l.market_name"""

_FIRST_WEEK_CTE = f"""{_LISTED_CTE},
per_home AS (
    SELECT l.home_id, l.listing_month, l.market_name, count(DISTINCT v.customer_id) AS unique_visitors_7_days
    FROM listed l JOIN home_visits v ON v.home_id = l.home_id
    WHERE v.visited_at BETWEEN CAST(l.list_date AS TIMESTAMP) AND CAST(l.list_date AS TIMESTAMP) + INTERVAL 7 DAY
    GROUP BY l.home_id, l.listing_month, l.market_name
)"""

FIRST_WEEK_VISITORS_PER_HOME_SQL = f"WITH {_FIRST_WEEK_CTE} SELECT * FROM per_home"

FIRST_WEEK_UNIQUE_VISITORS_SQL = f"""
WITH {_FIRST_WEEK_CTE}
SELECT listing_month, market_name, avg(unique_visitors_7_days) AS avg_unique_visitors_first_7_days
FROM per_home GROUP BY listing_month, market_name"""

COHORT_SCORECARD_SQL = f"""
WITH {_FIRST_WEEK_CTE},
counts AS (
    SELECT listing_month, market_name, count(home_id) AS total_listed_homes,
           100.0 * sum(CASE WHEN home_id IN (SELECT home_id FROM listing_offers WHERE home_id IS NOT NULL) THEN 1 ELSE 0 END)
           / count(*) AS offer_percentage
    FROM listed GROUP BY listing_month, market_name
),
visitors AS (
    SELECT listing_month, market_name, avg(unique_visitors_7_days) AS avg_unique_visitors_first_7_days
    FROM per_home GROUP BY listing_month, market_name
)
SELECT c.listing_month, c.market_name, c.total_listed_homes, c.offer_percentage, v.avg_unique_visitors_first_7_days
FROM counts c LEFT JOIN visitors v
  ON v.listing_month = c.listing_month AND v.market_name IS NOT DISTINCT FROM c.market_name"""

OFFER_RATE_BY_EARLY_VISITS_SQL = f"""
WITH {_LISTED_CTE},
flags AS (
    SELECT l.listing_month, l.market_name,
           EXISTS (
               SELECT 1 FROM home_visits v
               WHERE v.home_id = l.home_id
                 AND v.visited_at BETWEEN CAST(l.list_date AS TIMESTAMP) AND CAST(l.list_date AS TIMESTAMP) + INTERVAL 7 DAY
           ) AS early_visited,
           l.home_id IN (SELECT home_id FROM listing_offers WHERE home_id IS NOT NULL) AS has_offer
    FROM listed l
)
SELECT listing_month, market_name, coalesce(early_visited, FALSE) AS early_visited, count(*) AS listed_rows,
       100.0 * sum(CASE WHEN has_offer THEN 1 ELSE 0 END) / count(*) AS offer_percentage
FROM flags GROUP BY ALL"""

MONTHLY_VISITS_BY_CHANNEL_SQL = """
SELECT CAST(date_trunc('month', visited_at) AS DATE) AS period_start, strftime(visited_at, '%Y-%m') AS period,
       channel, count(DISTINCT visit_id) AS visits, count(DISTINCT customer_id) AS visitors
FROM home_visits GROUP BY ALL"""

COHORT_DAYS_TO_FIRST_OFFER_SQL = f"""
WITH {_LISTED_CTE},
firsts AS (
    SELECT l.home_id, l.list_date, l.listing_month, l.market_name,
           min(CAST(o.offer_at AS DATE)) AS first_offer_date
    FROM (SELECT DISTINCT home_id, list_date, listing_month, market_name FROM listed WHERE home_id IS NOT NULL) l
    JOIN listing_offers o ON o.home_id = l.home_id AND CAST(o.offer_at AS DATE) >= l.list_date
    GROUP BY ALL
)
SELECT listing_month, market_name, count(*) AS homes_with_offer,
       quantile_cont(CAST(first_offer_date - list_date AS DOUBLE), 0.5) AS median_days_to_first_offer,
       avg(CAST(first_offer_date - list_date AS DOUBLE)) AS mean_days_to_first_offer
FROM firsts GROUP BY listing_month, market_name"""

# ---------------------------------------------------------------------------------------
# Data quality

DEDUPE_HOME_VISITS_SQL = "SELECT * FROM home_visits QUALIFY row_number() OVER (PARTITION BY visit_id) = 1"

DEDUPE_LISTING_OFFERS_SQL = "SELECT * FROM listing_offers QUALIFY row_number() OVER (PARTITION BY offer_id) = 1"


def _orphans_sql(table: str, id_col: str, time_col: str) -> str:
    return f"""
SELECT DISTINCT e.{id_col}, e.home_id, e.{time_col},
       CASE WHEN e.home_id IS NULL THEN 'null_home'
            WHEN NOT EXISTS (SELECT 1 FROM homes h WHERE h.home_id = e.home_id) THEN 'unknown_home'
            ELSE 'never_listed' END AS reason
FROM {table} e
WHERE e.home_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM homes h WHERE h.home_id = e.home_id AND h.list_date IS NOT NULL)"""


ORPHAN_OFFERS_SQL = _orphans_sql("listing_offers", "offer_id", "offer_at")
ORPHAN_VISITS_SQL = _orphans_sql("home_visits", "visit_id", "visited_at")

DUPLICATE_HOME_IDS_SQL = """
SELECT home_id, count(*) AS copies,
       count(DISTINCT (home_id, list_date, market_name, home_state, zip_code, list_price, updated_at)) AS distinct_versions
FROM homes WHERE home_id IS NOT NULL GROUP BY home_id HAVING count(*) >= 2"""

LATE_VISITS_SQL = """
SELECT DISTINCT visit_id, home_id, visited_at, ingested_at,
       epoch_us(ingested_at - visited_at) / 3600000000.0 AS delay_hours
FROM home_visits WHERE ingested_at > visited_at + INTERVAL 24 HOUR"""

HOME_STATE_CONFLICTS_SQL = """
SELECT home_id, list_date, home_state,
       CASE WHEN list_date IS NULL THEN 'state_without_list_date' ELSE 'list_date_but_unlisted' END AS conflict
FROM (SELECT DISTINCT * FROM homes)
WHERE (list_date IS NULL AND home_state IN ('listed', 'pending', 'sold', 'withdrawn'))
   OR (list_date IS NOT NULL AND home_state = 'unlisted')"""

MARKET_NAME_VARIANTS_SQL = """
WITH names AS (
    SELECT market_name, lower(regexp_replace(market_name, '^\\s+|\\s+$', '', 'g')) AS normalized_name, count(*) AS rows
    FROM homes WHERE market_name IS NOT NULL GROUP BY market_name
)
SELECT normalized_name, market_name, rows FROM names
WHERE normalized_name IN (SELECT normalized_name FROM names GROUP BY normalized_name HAVING count(*) >= 2)"""

# ---------------------------------------------------------------------------------------
# Reports

_GROUP_CASE = """CASE metric
    WHEN 'mls_contract_to_listing_ratio' THEN 'Contract to Listing Ratios'
    WHEN 'od_contract_to_listing_ratio' THEN 'Contract to Listing Ratios'
    WHEN 'contract_conversion_vs_market' THEN 'Contract Conversion vs Market'
    WHEN 'listings_od_market_share' THEN 'Listings Market Share'
    WHEN 'contracts_od_market_share' THEN 'Contracts Market Share'
    WHEN 'visits_to_listings_ratio' THEN 'Visits to Listings Ratio'
    WHEN 'visits_to_contracts_ratio' THEN 'Visits to Contracts Ratio' END"""


def _unpivot(source_sql: str, ids: str) -> str:
    return (
        f"WITH trend AS ({source_sql})\n"
        f"SELECT {ids}, metric, CAST(value AS DOUBLE) AS value FROM trend "
        f"UNPIVOT INCLUDE NULLS (value FOR metric IN ({', '.join(_METRICS)}))"
    )


PERFORMANCE_REPORT_DAILY_SQL = (
    f"WITH long AS ({_unpivot(PERFORMANCE_TREND_DAILY_SQL, 'period_start, period')})\n"
    f"SELECT period_start, period, {_GROUP_CASE} AS metric_group, metric, value FROM long"
)

PERFORMANCE_REPORT_MONTHLY_SQL = (
    f"WITH long AS ({_unpivot(PERFORMANCE_TREND_MONTHLY_SQL, 'period_start, period')})\n"
    f"SELECT period_start, period, {_GROUP_CASE} AS metric_group, metric, value,\n"
    "CASE WHEN value IS NULL THEN NULL WHEN isinf(value) AND value > 0 THEN 'Infinity'\n"
    "     WHEN metric IN ('visits_to_listings_ratio', 'visits_to_contracts_ratio') THEN printf('%.1f', value)\n"
    "     ELSE printf('%.3f', value) END AS label\n"
    "FROM long"
)

METRIC_SERIES_LONG_SQL = (
    f"WITH long AS ({_unpivot(PERFORMANCE_TREND_BY_BAND_MONTHLY_SQL, 'period_start, period, price_band')})\n"
    "SELECT period_start, period, price_band, metric, metric || '_' || price_band AS series,\n"
    "       list_aggregate(list_transform(string_split(metric, '_'), lambda w: upper(w[1]) || lower(w[2:])), 'string_agg', ' ') AS display_name,\n"
    "       value FROM long"
)

MONTHS_OUTPERFORMING_MARKET_SQL = (
    f"WITH trend AS ({PERFORMANCE_TREND_MONTHLY_SQL})\n"
    "SELECT period_start, period, contract_conversion_vs_market, contract_conversion_vs_market > 1 AS outperforms_market FROM trend"
)

ZIP_OUTPERFORMANCE_SUMMARY_SQL = (
    f"WITH trend AS ({PERFORMANCE_TREND_BY_ZIP_MONTHLY_SQL})\n"
    "SELECT zip_code, count(contract_conversion_vs_market) AS months_with_value,\n"
    "       count(*) FILTER (WHERE contract_conversion_vs_market > 1) AS months_outperforming,\n"
    "       CASE WHEN count(contract_conversion_vs_market) > 0 THEN\n"
    "            (count(*) FILTER (WHERE contract_conversion_vs_market > 1))::DOUBLE / count(contract_conversion_vs_market) END AS share_outperforming\n"
    "FROM trend GROUP BY zip_code"
)

TOP_ZIPS_BY_CONTRACT_SHARE_SQL = (
    f"WITH trend AS ({PERFORMANCE_TREND_BY_ZIP_MONTHLY_SQL}),\n"
    "ranked AS (\n"
    "    SELECT period_start, period, CAST(row_number() OVER (PARTITION BY period ORDER BY contracts_od_market_share DESC, zip_code ASC) AS INTEGER) AS rank,\n"
    "           zip_code, contracts_od_market_share FROM trend WHERE contracts_od_market_share IS NOT NULL\n"
    ")\n"
    "SELECT * FROM ranked WHERE rank <= 10"
)

EXPORT_ROWS_CSV_SQL = EXPLORE_ROWS_SQL

# The streaming jobs end, after consuming their whole input, at their batch counterparts.
STREAM_DAILY_VISIT_COUNTS_SQL = """
SELECT CAST(visited_at AS DATE) AS visit_date, channel, count(DISTINCT visit_id) AS visits,
       count(DISTINCT customer_id) AS visitors
FROM home_visits GROUP BY ALL"""

EXPORT_METRICS_CSV_SQL = (
    f"WITH trend AS ({DASHBOARD_DEFAULT_TREND_SQL})\n"
    "SELECT period AS date, mls_contract_to_listing_ratio, od_contract_to_listing_ratio FROM trend"
)

EXPORT_MEASURE_CSV_SQL = (
    f"WITH trend AS ({MEASURE_TREND_MONTHLY_SQL})\n"
    "SELECT period AS date, value AS od_home_visits FROM trend WHERE measure = 'od_home_visits'"
)

MARKET_DAILY_HISTORY_SQL = f"""
WITH {CLEAN_CTE},
moments AS (
    SELECT *, row({", ".join(_MEASURES)}) AS counts FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY date, price_band, zip_code, received_at
        ORDER BY {", ".join(f"{m} DESC NULLS LAST" for m in _MEASURES)}
    ) = 1
),
compared AS (
    SELECT *, lag(counts) OVER w AS before, row_number() OVER w AS place FROM moments
    WINDOW w AS (PARTITION BY date, price_band, zip_code ORDER BY received_at)
)
SELECT date, price_band, zip_code, {", ".join(_MEASURES)}, received_at AS known_from,
       lead(received_at) OVER (PARTITION BY date, price_band, zip_code ORDER BY received_at) AS known_to
FROM compared WHERE place = 1 OR counts IS DISTINCT FROM before"""

_UNUSUAL_PARTS = "\nUNION ALL\n".join(
    f"""SELECT a.date, a.price_band, a.zip_code, '{m}' AS measure, CAST(any_value(a.{m}) AS DOUBLE) AS value,
       avg(b.{m}) AS expected, greatest(stddev_samp(b.{m}), 1.0) AS spread
FROM clean a JOIN clean b ON a.price_band = b.price_band AND a.zip_code = b.zip_code AND a.date - b.date BETWEEN 1 AND 28
GROUP BY ALL HAVING count(b.{m}) >= 14"""
    for m in _MEASURES
)
UNUSUAL_DAILY_COUNTS_SQL = f"""
WITH {CLEAN_CTE},
judged AS ({_UNUSUAL_PARTS})
SELECT *, (value - expected) / spread AS deviation FROM judged WHERE abs((value - expected) / spread) > 4"""

MIX_ADJUSTED_CONVERSION_SQL = f"""
WITH {CLEAN_CTE},
monthly AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS period_start, strftime(date, '%Y-%m') AS period,
           sum(od_contracts)::DOUBLE AS od_contracts, sum(od_listings::DOUBLE * mls_contracts / mls_listings) AS expected_contracts,
           sum(od_listings)::DOUBLE AS od_listings, sum(mls_contracts)::DOUBLE / sum(mls_listings)::DOUBLE AS market
    FROM clean
    WHERE price_band IS NOT NULL AND zip_code IS NOT NULL AND mls_contracts IS NOT NULL AND od_listings IS NOT NULL
      AND od_contracts IS NOT NULL AND mls_listings > 0
    GROUP BY ALL
)
SELECT period_start, period, od_contracts, expected_contracts,
       od_contracts / nullif(od_listings, 0) / nullif(market, 0) AS conversion_vs_market,
       expected_contracts / nullif(od_listings, 0) / nullif(market, 0) AS mix_effect,
       od_contracts / nullif(expected_contracts, 0) AS adjusted_conversion_vs_market
FROM monthly"""

RETURNING_FIRST_WEEK_VISITORS_SQL = f"""
WITH {_LISTED_CTE},
seen AS (
    SELECT l.listing_month, l.market_name, v.customer_id, v.visited_at,
           v.visited_at > CAST(l.list_date AS TIMESTAMP) + INTERVAL 7 DAY AS is_later
    FROM listed l JOIN home_visits v ON v.home_id = l.home_id AND v.visited_at >= CAST(l.list_date AS TIMESTAMP)
    WHERE v.customer_id IS NOT NULL
),
firsts AS (
    SELECT listing_month, market_name, customer_id, min(visited_at) AS first_visit FROM seen WHERE NOT is_later GROUP BY ALL
)
SELECT f.listing_month, f.market_name, count(*) AS first_week_visitors, count(*) FILTER (WHERE came_back) AS returning_visitors,
       count(*) FILTER (WHERE came_back) / count(*) AS returning_share
FROM (
    SELECT f.*, EXISTS (
        SELECT 1 FROM seen s WHERE s.is_later AND s.visited_at > f.first_visit AND s.customer_id = f.customer_id
          AND s.listing_month = f.listing_month AND s.market_name IS NOT DISTINCT FROM f.market_name
    ) AS came_back
    FROM firsts f
) f GROUP BY ALL"""


ACCEPTED_OFFER_TO_LIST_PRICE_SQL = """
WITH pairs AS (
    SELECT DISTINCT o.offer_id, strftime(o.offer_at, '%Y-%m') AS offer_month, h.market_name, h.list_price,
           o.offer_price / h.list_price AS ratio
    FROM listing_offers o JOIN homes h ON h.home_id = o.home_id
    WHERE o.offer_status = 'accepted' AND o.offer_price IS NOT NULL AND h.list_date IS NOT NULL AND h.list_price > 0
)
SELECT offer_month, market_name, count(DISTINCT offer_id) AS accepted_offers, avg(ratio) AS mean_price_ratio,
       quantile_cont(ratio, 0.5) AS median_price_ratio
FROM pairs GROUP BY offer_month, market_name"""


def changed_months_sql(cut: str) -> str:
    """Months and zip codes whose clean counts rows received from ``cut`` on have changed."""
    old = CLEAN_CTE.replace("checked", "old_checked").replace("valid AS", "old_valid AS").replace("FROM valid", "FROM old_valid")
    old = old.replace("clean AS", "old_clean AS").replace("FROM market_daily", f"FROM market_daily WHERE received_at < TIMESTAMP '{cut}'")
    differs = " OR ".join(f"c.{m} IS DISTINCT FROM o.{m}" for m in _MEASURES)
    return f"""
WITH {CLEAN_CTE},{old},
changed AS (
    SELECT CAST(date_trunc('month', c.date) AS DATE) AS period_start, c.zip_code, count(DISTINCT c.date) AS changed_days
    FROM clean c LEFT JOIN old_clean o
      ON o.date = c.date AND o.price_band IS NOT DISTINCT FROM c.price_band AND o.zip_code = c.zip_code
    WHERE c.zip_code IS NOT NULL AND (o.date IS NULL OR {differs})
    GROUP BY ALL
),
trend AS ({PERFORMANCE_TREND_BY_ZIP_MONTHLY_SQL})
SELECT period_start, period, zip_code, changed_days, {", ".join(_METRICS)}
FROM trend JOIN changed USING (period_start, zip_code)"""


# Query name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "load_market_daily": LOAD_MARKET_DAILY_SQL,
    "market_daily_rejects": MARKET_DAILY_REJECTS_SQL,
    "market_daily_restatements": MARKET_DAILY_RESTATEMENTS_SQL,
    "daily_metrics": DAILY_METRICS_SQL,
    "dashboard_default_trend": DASHBOARD_DEFAULT_TREND_SQL,
    "performance_trend_monthly": PERFORMANCE_TREND_MONTHLY_SQL,
    "performance_trend_weekly": PERFORMANCE_TREND_WEEKLY_SQL,
    "performance_trend_daily": PERFORMANCE_TREND_DAILY_SQL,
    "performance_trend_by_band_monthly": PERFORMANCE_TREND_BY_BAND_MONTHLY_SQL,
    "performance_trend_by_selected_zips_weekly": PERFORMANCE_TREND_BY_SELECTED_ZIPS_WEEKLY_SQL,
    "performance_trend_by_zip_monthly": PERFORMANCE_TREND_BY_ZIP_MONTHLY_SQL,
    "performance_trend_by_band_zip_monthly": PERFORMANCE_TREND_BY_BAND_ZIP_MONTHLY_SQL,
    "measure_trend_monthly": MEASURE_TREND_MONTHLY_SQL,
    "measure_trend_weekly_by_band": MEASURE_TREND_WEEKLY_BY_BAND_SQL,
    "measure_trend_monthly_by_zip": MEASURE_TREND_MONTHLY_BY_ZIP_SQL,
    "measure_trend_daily_by_band_zip": MEASURE_TREND_DAILY_BY_BAND_ZIP_SQL,
    "explore_rows": EXPLORE_ROWS_SQL,
    "export_rows_csv": EXPORT_ROWS_CSV_SQL,
    "export_metrics_csv": EXPORT_METRICS_CSV_SQL,
    "export_measure_csv": EXPORT_MEASURE_CSV_SQL,
    "summary_statistics": SUMMARY_STATISTICS_SQL,
    "dimension_values": DIMENSION_VALUES_SQL,
    "date_bounds": DATE_BOUNDS_SQL,
    "measure_bounds": MEASURE_BOUNDS_SQL,
    "segment_grid": SEGMENT_GRID_SQL,
    "missing_segment_days": MISSING_SEGMENT_DAYS_SQL,
    "common_segment_dates": COMMON_SEGMENT_DATES_SQL,
    "listed_home_cohorts": LISTED_HOME_COHORTS_SQL,
    "monthly_listed_homes": MONTHLY_LISTED_HOMES_SQL,
    "monthly_currently_listed_homes": MONTHLY_CURRENTLY_LISTED_HOMES_SQL,
    "monthly_offer_percentage": MONTHLY_OFFER_PERCENTAGE_SQL,
    "cohort_homes_with_offers": COHORT_HOMES_WITH_OFFERS_SQL,
    "offers_by_cohort": OFFERS_BY_COHORT_SQL,
    "first_week_visitors_per_home": FIRST_WEEK_VISITORS_PER_HOME_SQL,
    "first_week_unique_visitors": FIRST_WEEK_UNIQUE_VISITORS_SQL,
    "cohort_scorecard": COHORT_SCORECARD_SQL,
    "cohort_scorecard_by_home": COHORT_SCORECARD_SQL,
    "offer_rate_by_early_visits": OFFER_RATE_BY_EARLY_VISITS_SQL,
    "monthly_visits_by_channel": MONTHLY_VISITS_BY_CHANNEL_SQL,
    "cohort_days_to_first_offer": COHORT_DAYS_TO_FIRST_OFFER_SQL,
    "dedupe_home_visits": DEDUPE_HOME_VISITS_SQL,
    "dedupe_listing_offers": DEDUPE_LISTING_OFFERS_SQL,
    "orphan_offers": ORPHAN_OFFERS_SQL,
    "orphan_visits": ORPHAN_VISITS_SQL,
    "duplicate_home_ids": DUPLICATE_HOME_IDS_SQL,
    "late_visits": LATE_VISITS_SQL,
    "home_state_conflicts": HOME_STATE_CONFLICTS_SQL,
    "market_name_variants": MARKET_NAME_VARIANTS_SQL,
    "performance_report_daily": PERFORMANCE_REPORT_DAILY_SQL,
    "performance_report_monthly": PERFORMANCE_REPORT_MONTHLY_SQL,
    "metric_series_long": METRIC_SERIES_LONG_SQL,
    "months_outperforming_market": MONTHS_OUTPERFORMING_MARKET_SQL,
    "zip_outperformance_summary": ZIP_OUTPERFORMANCE_SUMMARY_SQL,
    "top_zips_by_contract_share": TOP_ZIPS_BY_CONTRACT_SHARE_SQL,
    "accepted_offer_to_list_price": ACCEPTED_OFFER_TO_LIST_PRICE_SQL,
    "market_daily_history": MARKET_DAILY_HISTORY_SQL,
    "unusual_daily_counts": UNUSUAL_DAILY_COUNTS_SQL,
    "mix_adjusted_conversion": MIX_ADJUSTED_CONVERSION_SQL,
    "returning_first_week_visitors": RETURNING_FIRST_WEEK_VISITORS_SQL,
    "refresh_changed_months": changed_months_sql("2024-12-01 00:00:00"),
    "upsert_market_daily": LOAD_MARKET_DAILY_SQL,
    "stream_market_daily": LOAD_MARKET_DAILY_SQL,
    "stream_market_daily_metrics": PERFORMANCE_TREND_DAILY_SQL,
    "stream_dedupe_visits": DEDUPE_HOME_VISITS_SQL,
    "stream_daily_visit_counts": STREAM_DAILY_VISIT_COUNTS_SQL,
    "stream_first_week_visitors": FIRST_WEEK_UNIQUE_VISITORS_SQL,
    "stream_offer_percentage": MONTHLY_OFFER_PERCENTAGE_SQL,
}
