"""Test that the weekly models recover known effects from synthetic sales data."""

from __future__ import annotations

import math
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.comparison import assert_same_table
from tests.tables import frame, loaded, get_sample_folder
from tillhouse.domain import TRADING_DATE_RANGE, DateRange
from tillhouse.plans.models.cannibalization import (
    pickup_cannibalization,
    promotion_cannibalization,
)
from tillhouse.plans.models.forecast import (
    Forecaster,
    forecast_weekly_units,
    get_holdout_span,
)
from tillhouse.plans.models.price_advice import (
    recommend_prices,
    recommend_list_prices,
    estimate_shrunk_elasticities,
)

ELASTICITY = -2.5
WEEKS = 104
PRODUCT_FAMILIES = [[f"P{family}{member}" for member in "ab"] for family in range(6)]


def get_week_start(week):
    return TRADING_DATE_RANGE.start + timedelta(weeks=week)


def generate_synthetic_market(
    sibling_promo_multiplier=1.0, post_promo_multiplier=1.0, sparse=False
):
    """Return raw tables for pairs of related products and the true units gained and lost to promotions.

    If `sparse` is set, weekly sales are Poisson counts averaging about one unit instead of a thousand.
    """
    rng = Random(8)
    poisson_rng = np.random.default_rng(8)
    tables = {
        name: [] for name in ("products", "price_history", "promotions", "pos_sales")
    }
    ground_truth = {
        "extra_units": 0.0,
        "cannibalized_units": 0.0,
        "pulled_forward_units": 0.0,
    }
    for brand, family in enumerate(PRODUCT_FAMILIES):
        promo_weeks = {product: set(rng.sample(range(WEEKS), 12)) for product in family}
        for product, sibling in (family, family[::-1]):
            tables["products"].append(
                (product, product, "", "Bier", str(brand), "", "2.46", "4")
            )
            for week in range(WEEKS + 1):
                price = rng.choice([3.6, 4.0, 4.4]) if week < WEEKS else 4.0
                week_bounds = (
                    str(get_week_start(week)),
                    str(get_week_start(week) + timedelta(days=6)),
                )
                tables["price_history"].append((product, str(price), *week_bounds))
                lift = 1.0
                if week in promo_weeks[product]:
                    tables["promotions"].append(
                        (f"PR{week}", product, *week_bounds, "20")
                    )
                    lift = 1.25 * 0.8**ELASTICITY
                sibling_effect = (
                    sibling_promo_multiplier if week in promo_weeks[sibling] else 1.0
                )
                post_promo_effect = (
                    post_promo_multiplier if week - 1 in promo_weeks[product] else 1.0
                )
                units = (
                    1000
                    * (price / 4) ** ELASTICITY
                    * lift
                    * sibling_effect
                    * post_promo_effect
                )
                units *= math.exp(rng.gauss(0, 0.02))
                units = int(poisson_rng.poisson(units / 1000)) if sparse else units
                if week < WEEKS:
                    tables["pos_sales"].append(
                        (week_bounds[0], "S1", product, str(units), "1", "0")
                    )
                    ground_truth["extra_units"] += units - units / lift
                    ground_truth["cannibalized_units"] += units / sibling_effect - units
                    ground_truth["pulled_forward_units"] += (
                        units / post_promo_effect - units
                    )
    return {
        f"raw_{name}": loaded(0, *rows) for name, rows in tables.items()
    }, ground_truth


def test_holdout_span_covers_last_full_weeks():
    expected = DateRange(date(2026, 5, 4), date(2026, 6, 28))
    assert (
        get_holdout_span(TRADING_DATE_RANGE) == get_holdout_span(expected) == expected
    )


def test_forecast_tracks_prices_without_holdout_leakage(spark, make_data, output):
    tables, _ = generate_synthetic_market()
    columns = ("product_id", "week_start", "forecast_units")
    result = (
        forecast_weekly_units(spark, make_data(**tables), output)
        .orderBy(*columns)
        .collect()
    )
    forecasts = [row.forecast_units for row in result]
    assert forecasts == approx([row.actual_units for row in result], rel=0.1)
    assert Forecaster.load(spark, f"{output}/forecast").products.count() == 12

    tables["raw_pos_sales"] = [
        row for row in tables["raw_pos_sales"] if row[0] < "2026-05-04"
    ]
    without_holdout = (
        forecast_weekly_units(spark, make_data(**tables)).orderBy(*columns).collect()
    )
    assert [row.forecast_units for row in without_holdout] == approx(
        forecasts, rel=1e-12
    )


def test_forecast_fits_price_inelastic_product(spark, make_data):
    tables, _ = generate_synthetic_market()
    tables["raw_pos_sales"] = [
        (*row[:3], "5000", *row[4:]) if row[2] == "P0a" else row
        for row in tables["raw_pos_sales"]
    ]
    inelastic_df = forecast_weekly_units(spark, make_data(**tables)).filter(
        "product_id = 'P0a'"
    )
    assert [row.forecast_units for row in inelastic_df.collect()] == approx(
        [5000] * 8, rel=0.1
    )


def test_recommended_prices_match_known_optimum(spark, make_data):
    recommendations = recommend_list_prices(
        spark, make_data(**generate_synthetic_market()[0])
    ).collect()
    optimum = 2.46 * ELASTICITY / (1 + ELASTICITY)
    assert [row.elasticity for row in recommendations] == approx(
        [ELASTICITY] * 12, abs=0.06
    )
    assert [float(row.recommended_price_eur) for row in recommendations] == approx(
        [optimum] * 12, abs=0.07
    )
    assert all(
        row.reason == "optimum" and row.expected_margin_ratio >= 1
        for row in recommendations
    )


def test_elasticity_shrinks_to_category_unless_evidence_is_strong(spark):
    rng = Random(3)
    products = {f"usual{n}": (-1.0, 0.02) for n in range(40)}
    products |= {"steep": (-2.0, 0.02), "noisy": (-1.0, 1.0)}
    rows = [
        (
            product,
            get_week_start(week),
            int(1e4 * math.exp(slope * price + rng.gauss(0, noise))),
            price,
        )
        for product, (slope, noise) in products.items()
        for week, price in enumerate(rng.uniform(-0.15, 0.15) for _ in range(WEEKS))
    ]
    weekly_df = frame(
        spark, "product_id string, week_start date, units long, log_price double", rows
    )
    constants = {
        "pool": "Bier",
        "exposure": 1.0,
        "promo": 0.0,
        "summer": 0.0,
        "winter": 0.0,
    }
    panel_df = weekly_df.withColumns(
        {name: F.lit(value) for name, value in constants.items()}
    )
    estimates = {
        row.product_id: row for row in estimate_shrunk_elasticities(panel_df).collect()
    }
    steep = estimates["steep"]
    noisy = estimates["noisy"]
    assert (steep.elasticity, noisy.elasticity) == approx((-2.0, -1.0), abs=0.2)
    assert steep.elasticity_error < 0.1 < noisy.elasticity_error


def test_recommend_prices_applies_each_guardrail(spark):
    cases = [
        ("10", "5", -2.0, 0.0, None, "10.00", "optimum"),
        ("10", "5", -0.5, 0.1, None, "11.00", "step"),
        ("10", "1", -9.0, 0.1, None, "9.00", "step"),
        ("10", "5", -0.5, 0.1, "9", "9.45", "competitor"),
        ("10", "9.5", -0.5, 0.1, "9", "9.98", "markup"),
        ("0.3", "0.1", -2.0, 0.1, None, "0.39", "floor"),
        ("10", "5", -0.5, 0.4, None, "10.00", "weak_evidence"),
        ("10", "5", -1.7, 0.3, None, "10.00", "weak_evidence"),
        ("10", None, -2.0, 0.1, None, "10.00", "no_cost"),
        ("10", "5", 0.3, 0.1, "2", "10.00", "no_elasticity"),
        (None, "5", -2.0, 0.1, None, None, "no_price"),
    ]
    rows = [
        [
            *(Decimal(value) if isinstance(value, str) else value for value in numbers),
            reason,
        ]
        for *numbers, reason in cases
    ]
    schema = (
        "list_price_eur decimal(10,2), unit_cost_eur decimal(10,2), elasticity double, "
        "elasticity_error double, competitor_price_eur decimal(10,2), wanted decimal(10,2), "
        "why string"
    )
    actual = recommend_prices(frame(spark, schema, rows)).collect()
    assert [[row.recommended_price_eur, row.reason] for row in actual] == [
        row[5:] for row in rows
    ]


@pytest.mark.parametrize("kept", [(1.0, 1.0), (0.7, 0.85), (1e-6, 1.0)])
def test_cannibalization_totals_match_ground_truth(spark, make_data, kept):
    tables, ground_truth = generate_synthetic_market(*kept)
    result_df = promotion_cannibalization(spark, make_data(**tables))
    totals = (
        result_df.agg(*(F.sum(name).alias(name) for name in ground_truth))
        .first()
        .asDict()
    )
    assert totals == approx(ground_truth, abs=0.015 * ground_truth["extra_units"])


def test_sparse_sales_noise_is_not_flagged_as_cannibalization(spark, make_data):
    rows = promotion_cannibalization(
        spark, make_data(**generate_synthetic_market(sparse=True)[0])
    ).collect()
    assert not any(
        row.cannibalization_is_clear or row.pull_forward_is_clear for row in rows
    )
    assert all(row.net_extra_units == row.extra_units >= 0 for row in rows)


def test_cannibalization_is_detected_in_pickup_but_not_pos_sales(spark):
    def compute_loss_ratios(job):
        columns = ("extra_units", "cannibalized_units", "pulled_forward_units")
        extra_units, *losses = (
            job(spark, get_sample_folder("sf0.1")).groupBy().sum(*columns).first()
        )
        return [units / extra_units for units in losses]

    assert compute_loss_ratios(promotion_cannibalization) == approx([0, 0], abs=0.02)
    assert min(compute_loss_ratios(pickup_cannibalization)) > 0.1


@pytest.mark.parametrize("job", [promotion_cannibalization, recommend_list_prices])
def test_reloaded_duplicate_sales_do_not_change_results(spark, make_data, job):
    tables, _ = generate_synthetic_market(0.7, 0.85)
    expected = job(spark, make_data(**tables)).toArrow()
    tables["raw_pos_sales"] += loaded(
        1, *(row[:6] for row in tables["raw_pos_sales"][::3])
    )
    assert_same_table(job(spark, make_data(**tables)).toArrow(), expected)


def test_forecast_handles_intermittent_demand_and_quantity_outliers(spark, make_data):
    tables, _ = generate_synthetic_market()
    sales = [row for row in tables["raw_pos_sales"] if row[2] != "P0a"]
    sparse_sales = [
        (str(get_week_start(week)), "S1", "P0a", "5", "1", "0")
        for week in range(0, WEEKS, 5)
    ]
    outlier = (str(get_week_start(90)), "S2", "P1a", "999999999", "1", "0")
    tables["raw_pos_sales"] = sales + loaded(0, *sparse_sales, outlier)
    for row in forecast_weekly_units(spark, make_data(**tables)).collect():
        if row.product_id == "P0a":
            assert 0.3 < row.forecast_units < 3
        else:
            assert row.forecast_units == approx(row.actual_units, rel=0.1)
