"""Forecast against a brute-force least-squares fit; propensity model against a prior-only baseline."""

import datetime as dt

import numpy as np
import pytest

from marketpulse.operators.forecast import linear_trend_forecast
from marketpulse.operators.cohorts import first_week_visitors_per_home
from marketpulse.operators.propensity import score_offer_propensity
from marketpulse.plans import jobs
from marketpulse.sources.tables import read_table


def test_linear_forecast_matches_least_squares(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 7)]
    ys = [0.10, 0.12, 0.11, float("inf"), 0.15, 0.16]
    rows = [(d, "A", y) for d, y in zip(months, ys)] + [(dt.date(2024, 1, 1), "B", None), (dt.date(2024, 2, 1), "B", 0.2)]
    trend = spark.createDataFrame(rows, "period_start date, zip_code string, r double")
    out = {(r["zip_code"], r["horizon"]): r for r in linear_trend_forecast(trend, ["zip_code"], ["r"], horizon=2).collect()}
    t = np.array([0, 1, 2, 4, 5], dtype=float)
    y = np.array([0.10, 0.12, 0.11, 0.15, 0.16])
    slope, intercept = np.polyfit(t, y, 1)
    assert out[("A", 1)]["forecast"] == pytest.approx(intercept + slope * 6)
    assert out[("A", 2)]["forecast"] == pytest.approx(intercept + slope * 7)
    assert out[("A", 1)]["period"] == "2024-07" and out[("A", 1)]["fitted_months"] == 5
    assert out[("B", 1)]["forecast"] == pytest.approx(0.2)


def test_forecast_starts_after_the_last_month_of_the_feed(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 5)]
    rows = [(d, z, y) for z, ys in {"A": [0.1, 0.2, 0.3, float("inf")], "B": [None] * 4}.items() for d, y in zip(months, ys)]
    trend = spark.createDataFrame(rows, "period_start date, zip_code string, r double")
    out = {r["zip_code"]: r for r in linear_trend_forecast(trend, ["zip_code"], ["r"], horizon=1).collect()}
    assert (out["A"]["period"], out["A"]["fitted_months"]) == ("2024-05", 3)
    assert out["A"]["forecast"] == pytest.approx(0.5)
    assert out["B"]["period"] == "2024-05" and out["B"]["forecast"] is None


def loss_against_prior(scored, rate=None):
    """Log loss of the scores as a share of that of ``rate``, by default the rows' own mean."""
    held = scored.select("received_offer", "offer_probability").toPandas()
    assert len(held) > 100
    y, p = held["received_offer"].to_numpy(), held["offer_probability"].to_numpy()
    loss = lambda q: -np.mean(y * np.log(q) + (1 - y) * np.log(1 - q))
    return loss(p) / loss(rate or y.mean())


def test_propensity_model_stays_at_the_prior_without_an_effect(spark, data_dir):
    scored = jobs.offer_propensity_model(spark, f"{data_dir}/sf0.01")
    known = scored.where("not is_holdout").agg({"received_offer": "avg"}).first()[0]
    assert loss_against_prior(scored.where("is_holdout"), known) < 1.002


def test_past_outcomes_tell_offers_on_held_out_past_homes(spark, data_dir):
    scored = jobs.offer_chance_by_past_homes(spark, f"{data_dir}/sf0.01")
    assert loss_against_prior(scored.where("is_past")) < 0.99
    assert scored.where("not is_past").count() > 0


def test_propensity_model_beats_the_prior_where_offers_follow_visits(spark, data_dir):
    homes, offers, visits = (
        read_table(spark, f"{data_dir}/sf0.01", t) for t in ("homes", "listing_offers", "home_visits")
    )
    # Made-up offers: every home with two or more visitors in its first week gets one.
    busy = first_week_visitors_per_home(homes, visits).where("unique_visitors_7_days >= 2").select("home_id").distinct()
    offers = offers.join(busy, "home_id", "right").select(*offers.columns)
    scored = score_offer_propensity(homes, offers, visits)
    assert loss_against_prior(scored.where("is_holdout")) < 0.7
