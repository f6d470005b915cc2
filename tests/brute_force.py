"""Independent single-machine reference checks for results that cannot be expressed in SQL."""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pytest import approx

from tests.comparison import assert_same_table, run_sql
from tillhouse.domain import CATEGORIES
from tillhouse.sources.feeds import CSV_FEEDS
from tillhouse.specs import has_spec, render_spec_sql

SALES_SQL = f"({render_spec_sql('stg_pos_sales')})"
PRODUCT_SALES_SQL = (
    f"{SALES_SQL} JOIN ({render_spec_sql('upsert_products')}) USING (product_id)"
)
SHARE_COLUMNS = [f"share_{category.lower()}" for category in CATEGORIES]
STORE_SIZES_SQL = "(VALUES ('Kompakt', 0.6), ('Standard', 1.0), ('XL', 1.7)) AS formats(store_format, size)"
# Each `sale` array holds the units sold, the exposure, and the five design matrix terms.
POISSON_OBSERVATIONS_SQL = f"""
    SELECT category, store_id, [0.85, 0.85, 0.9, 1.0, 1.35, 1.45][isodow(sale_date)] AS weekday, [
        units_sold::DOUBLE, weekday * size,
        1, ln(unit_price_eur::DOUBLE / initial_list_price_eur), is_promo::DOUBLE,
        exp(-0.5 * pow((dayofyear(sale_date) - 200) / 45, 2)),
        exp(-0.5 * pow(least(dayofyear(sale_date), 366 - dayofyear(sale_date)) / 25, 2))
    ] AS sale
    FROM {PRODUCT_SALES_SQL}
    JOIN ({render_spec_sql("upsert_stores")}) USING (store_id)
    JOIN {STORE_SIZES_SQL} USING (store_format)
    WHERE units_sold > 0 AND unit_price_eur > 0 AND initial_list_price_eur > 0
        AND is_promo IS NOT NULL AND isodow(sale_date) < 7 AND category IN {CATEGORIES}"""
POISSON_SALES_SQL = (
    f"SELECT category, list(sale) AS sales FROM ({POISSON_OBSERVATIONS_SQL}) GROUP BY 1"
)


def _index_by_key(table: pa.Table, *keys: str) -> dict[tuple, dict]:
    rows = {tuple(row[key] for key in keys): row for row in table.to_pylist()}
    assert len(rows) == table.num_rows
    return rows


def _pair_rows_by_key(
    actual: pa.Table, expected: pa.Table, *keys: str
) -> list[tuple[dict, dict]]:
    actual_by_key = _index_by_key(actual, *keys)
    expected_by_key = _index_by_key(expected, *keys)
    assert actual_by_key.keys() == expected_by_key.keys()
    return [(actual_by_key[key], expected_by_key[key]) for key in actual_by_key]


def _assert_estimates_close(actual: pa.Table, exact: pa.Table, *keys: str) -> None:
    assert actual.column_names == exact.column_names
    for actual_row, exact_row in _pair_rows_by_key(actual, exact, *keys):
        for column, value in exact_row.items():
            is_estimate = column.startswith("approx_")
            assert actual_row[column] == (
                approx(value, rel=0.05, abs=2) if is_estimate else value
            )


def sales_files_to_staging(rows: pa.Table, data_dir: str) -> None:
    expected = run_sql(data_dir, render_spec_sql("staged_landed_sales"))
    assert_same_table(rows.drop_columns("loaded_at"), expected)
    assert rows["loaded_at"].null_count == 0
    assert len(rows["loaded_at"].unique()) <= 1


def failing_test_rows(rows: pa.Table, data_dir: str) -> None:
    """Check that each data test's failing rows match the reported counts and invalid values."""
    report_queries = [
        f"SELECT model, column_name, '{kind}' AS kind, bad_value, row_count "
        f"FROM ({render_spec_sql(f'check_{kind}')})"
        for kind in ("unique", "accepted_values", "relationships")
    ]
    not_null_sql = render_spec_sql("check_not_null")
    report_queries.append(
        f"SELECT model, column_name, 'not_null', NULL, null_rows FROM ({not_null_sql})"
    )
    expected = Counter()
    reported = run_sql(data_dir, " UNION ALL ".join(report_queries))
    for *failure_key, count in map(dict.values, reported.to_pylist()):
        expected[tuple(failure_key)] += count
    assert expected == Counter(
        (model, column, kind, json.loads(record, parse_float=str)[column])
        for model, column, kind, _, _, record in map(dict.values, rows.to_pylist())
    )


def approx_raw_profile(rows: pa.Table, data_dir: str) -> None:
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{feed.table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
            count(*) - count({column}) AS null_count, max(length({column})) AS max_length,
            count(DISTINCT {column}) AS approx_distinct FROM {feed.table}"""
        for feed in CSV_FEEDS
        for column in feed.columns
    )
    _assert_estimates_close(
        rows, run_sql(data_dir, exact_sql), "table_name", "column_name"
    )


def approx_monthly_reach(rows: pa.Table, data_dir: str) -> None:
    exact_sql = f"""
        SELECT grain, date_trunc(grain, sale_date)::DATE AS period_start, count(*) AS row_count,
            count(DISTINCT store_id) AS approx_stores,
            count(DISTINCT product_id) AS approx_products,
            count(DISTINCT (store_id, product_id)) AS approx_pairs
        FROM {SALES_SQL}, (VALUES ('month'), ('quarter'), ('year')) AS grains(grain)
        WHERE units_sold > 0 AND sale_date IS NOT NULL AND store_id || product_id IS NOT NULL
        GROUP BY grain, period_start"""
    _assert_estimates_close(rows, run_sql(data_dir, exact_sql), "grain", "period_start")


def approx_price_quantiles(rows: pa.Table, data_dir: str) -> None:
    prices_sql = f"""
        SELECT category, date_trunc('month', sale_date)::DATE AS sale_month,
            list(unit_price_eur ORDER BY unit_price_eur) AS prices
        FROM {PRODUCT_SALES_SQL}
        WHERE unit_price_eur > 0 AND sale_date IS NOT NULL AND category IS NOT NULL
        GROUP BY category, sale_month"""
    for actual_row, group in _pair_rows_by_key(
        rows, run_sql(data_dir, prices_sql), "category", "sale_month"
    ):
        prices = group["prices"]
        assert actual_row["row_count"] == len(prices)
        assert (actual_row["min_price_eur"], actual_row["max_price_eur"]) == (
            prices[0],
            prices[-1],
        )
        assert actual_row["p10_eur"] <= actual_row["p50_eur"] <= actual_row["p90_eur"]
        for percentile in (10, 50, 90):
            price = actual_row[f"p{percentile}_eur"]
            tolerance = 0.01 * len(prices) + 1
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(prices)
                <= max_rank + tolerance
            )


def fit_poisson_demand(rows: pa.Table, data_dir: str) -> None:
    """Check convergence: a Newton step from the reported fit, over individual sales, is near zero."""
    for actual_row, group in _pair_rows_by_key(
        rows, run_sql(data_dir, POISSON_SALES_SQL), "category"
    ):
        sales = np.array(group["sales"])
        units = sales[:, 0]
        exposure = sales[:, 1]
        design = sales[:, 2:]
        assert actual_row["observation_count"] == len(sales)
        if np.linalg.matrix_rank(design) < 5:
            assert actual_row["base_units"] is None
            continue
        lifts = [actual_row[f"{name}_lift"] for name in ("promo", "summer", "winter")]
        coefficients = np.array(
            [
                math.log(actual_row["base_units"]),
                actual_row["elasticity"],
                *np.log(lifts),
            ]
        )
        mean = exposure * np.exp(design @ coefficients)
        step = np.linalg.solve(design.T * mean @ design, design.T @ (units - mean))
        assert np.abs(step).max() < 1e-8


def fit_store_factors(rows: pa.Table, data_dir: str) -> None:
    sales = run_sql(
        data_dir,
        f"""SELECT store_id, product_id, units_sold::BIGINT AS units FROM {SALES_SQL}
        WHERE units_sold > 0 AND store_id || product_id IS NOT NULL""",
    ).to_pandas()
    by_store = sales.groupby("store_id").units
    factors = by_store.sum() * 0 + 1.0
    for _ in range(10):
        store_weight = sales.store_id.map(factors).groupby(sales.product_id).sum()
        product_levels = sales.groupby("product_id").units.sum() / store_weight
        factors = (
            by_store.sum()
            / sales.product_id.map(product_levels).groupby(sales.store_id).sum()
        )
    expected = {
        "store_id": pa.array(factors.index, pa.string()),
        "observation_count": by_store.size().to_numpy(),
        "units": by_store.sum().to_numpy(),
        "size_factor": (factors / factors.mean()).to_numpy(),
    }
    assert_same_table(rows, pa.table(expected))


def cluster_stores(rows: pa.Table, data_dir: str) -> None:
    share_exprs = ", ".join(
        f"sum(if(category = '{category}', revenue_eur, 0))::DOUBLE / sum(revenue_eur) AS {column}"
        for category, column in zip(CATEGORIES, SHARE_COLUMNS)
    )
    shares_sql = f"""SELECT store_id, {share_exprs} FROM {PRODUCT_SALES_SQL}
        WHERE revenue_eur > 0 AND store_id IS NOT NULL AND category IN {CATEGORIES} GROUP BY 1"""
    assert_same_table(
        rows.select(["store_id", *SHARE_COLUMNS]), run_sql(data_dir, shares_sql)
    )

    stores = sorted(rows.to_pylist(), key=lambda row: row["store_id"])
    points = [tuple(row[column] for column in SHARE_COLUMNS) for row in stores]
    clusters = defaultdict(list)
    for row, point in zip(stores, points):
        clusters[row["segment"]].append(point)
    assert list(clusters) == list(range(1, min(4, len(set(points))) + 1))
    centroids = {segment: np.mean(group, axis=0) for segment, group in clusters.items()}
    for row, point in zip(stores, points):
        assert row["distance"] == approx(math.dist(point, centroids[row["segment"]]))
        assert (
            row["distance"]
            <= min(math.dist(point, centroid) for centroid in centroids.values()) + 0.01
        )


def forecast_weekly_units(rows: pa.Table, data_dir: str) -> None:
    holdout_sql = f"""
        SELECT product_id, DATE '2026-05-04' + 7 * range::INTEGER AS week_start,
            coalesce(sum(units_sold) FILTER (sale_date - 7 * range::INTEGER
                BETWEEN DATE '2026-05-04' AND DATE '2026-05-10'), 0)::BIGINT AS actual_units,
            coalesce(sum(units_sold) FILTER (sale_date
                BETWEEN DATE '2026-04-27' AND DATE '2026-05-03'), 0)::BIGINT AS naive_units
        FROM {SALES_SQL}, range(8)
        WHERE units_sold > 0 AND sale_date >= DATE '2024-07-01'
            AND product_id IN (SELECT product_id FROM raw_products)
        GROUP BY product_id, range
        HAVING min(sale_date) < DATE '2026-05-04'"""
    assert_same_table(
        rows.drop_columns("forecast_units"), run_sql(data_dir, holdout_sql)
    )
    actual, naive, forecast = (
        rows[f"{name}_units"].to_numpy() for name in ("actual", "naive", "forecast")
    )
    assert np.all(np.isfinite(forecast) & (forecast >= 0))
    max_error_ratio = 0.95 if rows.num_rows >= 800 else 1.3
    assert (
        np.abs(forecast - actual).sum()
        <= max_error_ratio * np.abs(naive - actual).sum()
    )


def recommend_list_prices(rows: pa.Table, data_dir: str) -> None:
    """Check that inputs match the spec and the recommendation is the best feasible price by margin."""
    inputs_sql = f"""
        WITH standing AS (
            SELECT ean, arg_max(competitor_price_eur, observed_at) AS price
            FROM ({render_spec_sql("usable_quotes")})
            WHERE observed_at BETWEEN DATE '2026-06-17' AND DATE '2026-06-30'
            GROUP BY ean, competitor_name
        )
        SELECT product_id, category, unit_cost_eur, list_price_eur,
            (SELECT min(price) FROM standing WHERE ean = products.ean) AS competitor_price_eur
        FROM ({render_spec_sql("upsert_products")}) AS products
        JOIN ({render_spec_sql("daily_list_price")}) USING (product_id)
        WHERE price_date = DATE '2026-06-30'"""
    expected = run_sql(data_dir, inputs_sql)
    assert_same_table(rows.select(expected.column_names), expected)
    for row in rows.to_pylist():
        price = row["list_price_eur"]
        cost = row["unit_cost_eur"]
        elasticity = row["elasticity"]
        if price is None or price <= 0:
            assert (row["recommended_price_eur"], row["reason"]) == (None, "no_price")
        elif cost is None or cost <= 0 or elasticity is None or elasticity >= 0:
            assert row["recommended_price_eur"] == price
        elif _is_elasticity_inconclusive(row):
            assert (row["recommended_price_eur"], row["reason"]) == (
                price,
                "weak_evidence",
            )
        elif price < 1000:
            assert float(row["recommended_price_eur"] * 100) == approx(
                _find_optimal_price_cents(row), abs=1.01
            )


def _is_elasticity_inconclusive(row: dict) -> bool:
    """Return whether the elasticity's 90% confidence interval is too wide to act on.

    It is too wide if it includes non-negative values, or if its half-width exceeds 5% of the
    estimate and its bounds disagree on whether a small price increase raises the margin.
    """
    price = float(row["list_price_eur"])
    cost = float(row["unit_cost_eur"])
    ci_bounds = [
        row["elasticity"] + sign * 1.645 * row["elasticity_error"] for sign in (-1, 1)
    ]
    bounds_disagree = (
        len({price + bound * (price - cost) > 0 for bound in ci_bounds}) == 2
    )
    return ci_bounds[1] >= 0 or (
        bounds_disagree and ci_bounds[0] < 1.05 * row["elasticity"]
    )


def _find_optimal_price_cents(row: dict) -> int:
    price = row["list_price_eur"]
    cost = row["unit_cost_eur"]
    competitor_price = row["competitor_price_eur"]
    candidates = range(math.ceil(price * 90), math.floor(price * 110) + 1)
    candidates = [cents for cents in candidates if cents >= cost * 105] or candidates[
        -1:
    ]
    if competitor_price is not None:
        candidates = [
            cents for cents in candidates if cents <= competitor_price * 105
        ] or candidates[:1]
    best_cents = max(
        candidates,
        key=lambda cents: float(cents - cost * 100) * cents ** row["elasticity"],
    )
    return max(best_cents, 39)


def promotion_cannibalization(rows: pa.Table, data_dir: str) -> None:
    """Check that each promotion has one row and that its net extra units reconcile.

    The estimates themselves are tested elsewhere, on synthetic data with known effects.
    """
    promotions_sql = f"""
        SELECT product_id, promo_id, min(promo_date) AS first_day
        FROM ({render_spec_sql("daily_promotions")})
        WHERE promo_id IS NOT NULL AND product_id IN (SELECT product_id FROM raw_products)
        GROUP BY product_id, promo_id"""
    expected = run_sql(data_dir, promotions_sql)
    assert_same_table(rows.select(expected.column_names), expected)
    for row in rows.to_pylist():
        lost_units = row["cannibalized_units"] + row["pulled_forward_units"]
        assert math.isfinite(row["net_extra_units"])
        assert row["net_extra_units"] == approx(
            row["extra_units"] - lost_units, abs=1e-6
        )


def pickup_cannibalization(rows: pa.Table, data_dir: str) -> None:
    promotion_cannibalization(rows, data_dir)


def score_fitted_demand(rows: pa.Table, data_dir: str) -> None:
    expected_sql = f"""
        WITH fits AS ({_build_poisson_fit_sql(data_dir)}), sizes AS (
            SELECT store_id, sum(sale[1]) / sum(weekday * exp(list_dot_product(fit, sale[3:])))
                AS shown
            FROM ({POISSON_OBSERVATIONS_SQL}) JOIN fits USING (category) GROUP BY store_id
        )
        SELECT store_id, product_id, day AS demand_date, coalesce(shown, size) AS size_factor,
            CASE WHEN shelf_price_eur IS NOT NULL AND initial_list_price_eur > 0 THEN
                size_factor * weekday_factor * exp(fit[1] + fit[3] * on_promo::DOUBLE
                    + fit[2] * ln(greatest(shelf_price_eur, 0.01)::DOUBLE / initial_list_price_eur)
                    + fit[4] * summer + fit[5] * winter)
            END AS expected_units
        FROM (SELECT DISTINCT * FROM store_assortment)
        JOIN ({render_spec_sql("upsert_stores")}) USING (store_id)
        JOIN ({render_spec_sql("upsert_products")}) USING (product_id)
        JOIN ({render_spec_sql("daily_shelf_price")}) USING (product_id)
        JOIN ({render_spec_sql("span_days")}) ON day = price_date
        LEFT JOIN {STORE_SIZES_SQL} USING (store_format)
        LEFT JOIN sizes USING (store_id) LEFT JOIN fits USING (category)"""
    assert_same_table(rows, run_sql(data_dir, expected_sql))


def evaluate_price_requests(rows: pa.Table, data_dir: str) -> None:
    expected_sql = f"""
        WITH fits AS ({_build_poisson_fit_sql(data_dir)}), sales AS (
            SELECT sale.*, unit_cost_eur AS cost, fit[2] AS elasticity,
                CASE WHEN origin = 'change' AND old > 0 AND list_price_eur > 0
                    AND old <> list_price_eur AND fit IS NOT NULL
                    THEN list_price_eur::DOUBLE / old END AS step,
                units_sold * coalesce(pow(step, elasticity), 1) AS moved
            FROM ({render_spec_sql("upsert_pos_sales")}) AS sale
            JOIN (
                SELECT DISTINCT product_id, sale_date, list_price_eur AS old
                FROM ({render_spec_sql("price_sales")})
            ) USING (product_id, sale_date)
            LEFT JOIN ({render_spec_sql("upsert_products")}) USING (product_id)
            LEFT JOIN fits USING (category)
            LEFT JOIN ({render_spec_sql("merge_price_history")}) AS period
                ON period.product_id = sale.product_id AND sale_date BETWEEN valid_from AND valid_to
            WHERE units_sold > 0 AND unit_price_eur > 0
        )
        SELECT product_id, date_trunc('month', sale_date)::DATE AS sale_month,
            count(*) AS row_count, count(step) AS repriced_rows, sum(units_sold)::BIGINT AS units,
            sum(revenue_eur)::DECIMAL(31, 2) AS revenue_eur,
            sum(revenue_eur - units_sold::DECIMAL(19, 0) * cost)::DECIMAL(32, 2) AS margin_eur,
            sum(moved) AS new_units,
            sum(moved * unit_price_eur * coalesce(step, 1)) AS new_revenue_eur,
            sum(moved * (unit_price_eur * coalesce(step, 1) - cost)) AS new_margin_eur
        FROM sales GROUP BY 1, 2"""
    estimate_columns = ("new_units", "new_revenue_eur", "new_margin_eur")
    zeroing_exprs = ", ".join(
        f"if(abs({name}) < 1e-6, 0, {name}) AS {name}" for name in estimate_columns
    )
    assert_same_table(
        rows,
        run_sql(data_dir, f"SELECT * REPLACE ({zeroing_exprs}) FROM ({expected_sql})"),
    )


def _build_poisson_fit_sql(data_dir: str) -> str:
    """Return SQL for per-category Poisson coefficients, fitted on all sales by damped Newton steps."""
    value_rows = ["(NULL::VARCHAR, NULL::DOUBLE[])"]
    for group in run_sql(data_dir, POISSON_SALES_SQL).to_pylist():
        sales = np.array(group["sales"])
        units = sales[:, 0]
        exposure = sales[:, 1]
        design = sales[:, 2:]
        if np.linalg.matrix_rank(design) < 5:
            continue
        coefficients = np.zeros(5)
        for _ in range(200):
            mean = exposure * np.exp(design @ coefficients)
            step = np.linalg.solve(design.T * mean @ design, design.T @ (units - mean))
            coefficients += step / max(np.abs(design @ step).max(), 1)
        value_rows.append(
            f"('{group['category']}', '{coefficients.tolist()}'::DOUBLE[])"
        )
    return f"FROM (VALUES {', '.join(value_rows)}) AS found(category, fit)"


CHECKS = {
    check.__name__: check
    for check in (
        sales_files_to_staging,
        failing_test_rows,
        approx_raw_profile,
        approx_monthly_reach,
        approx_price_quantiles,
        fit_poisson_demand,
        fit_store_factors,
        cluster_stores,
        forecast_weekly_units,
        recommend_list_prices,
        promotion_cannibalization,
        pickup_cannibalization,
        score_fitted_demand,
        evaluate_price_requests,
    )
}


def assert_matches_reference(job_name: str, rows: pa.Table, data_dir: str) -> None:
    """Validate a job's output against its SQL spec or, if it has none, its entry in `CHECKS`."""
    if has_spec(job_name):
        assert_same_table(rows, run_sql(data_dir, render_spec_sql(job_name)))
    else:
        CHECKS[job_name](rows, data_dir)
