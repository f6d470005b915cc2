"""Test the generic operators against brute-force reference implementations and under data skew."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.tables import at, to_multiset, frame, collect_row_counts
from tillhouse.domain import OPEN_END_DATE, DateRange
from tillhouse.operators import joins, poisson
from tillhouse.operators.batches import split_by_time
from tillhouse.operators.calendar import calendar
from tillhouse.operators.components import connected_components
from tillhouse.operators.compounding import compound_with_floor
from tillhouse.operators.frames import repeat_rows
from tillhouse.operators.intervals import (
    DateBins,
    build_periods,
    range_join_on_day,
    find_overlapping_pairs,
    resolve_overlaps,
)
from tillhouse.operators.joins import (
    BROADCAST_ROWS,
    join_dimension,
    materialize_with_join_hint,
)
from tillhouse.operators.kmeans import k_means
from tillhouse.operators.least_squares import fit_least_squares
from tillhouse.operators.poisson import fit_poisson_regression
from tillhouse.operators.ranking import (
    add_row_numbers,
    range_partition,
    deduplicate_by_key,
)

DATE_RANGE = DateRange(date(2025, 1, 1), date(2025, 6, 30))
RANGE_SCHEMA = "key string, first_day date, last_day date, claim int"


def day(offset):
    return DATE_RANGE.start + timedelta(days=offset)


def generate_random_ranges(count):
    rng = Random(3)
    starts = [rng.randrange(-90, 290) for _ in range(count)]
    ranges = [
        (rng.choice("aab"), day(start), day(start + rng.randrange(-2, 70)), priority)
        for priority, start in enumerate(starts)
    ]
    return [*ranges, ("b", day(100), OPEN_END_DATE, -1), ("b", None, day(5), 999)]


def get_final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "blocks", [DateBins.of_span(DATE_RANGE), DateBins([312, 315, 316]), DateBins([])]
)
def test_range_join_matches_highest_priority_range_for_any_bin_size(spark, blocks):
    ranges = generate_random_ranges(40)
    days = [*map(day, range(-120, 400)), OPEN_END_DATE, None]
    probes = [(key, probe_date) for key in ("a", "b", "c", None) for probe_date in days]

    def get_max_priority(key, probe_date):
        candidates = [row for row in ranges if row[0] == key and row[1] and probe_date]
        priorities = [
            priority
            for _, start, end, priority in candidates
            if start <= probe_date <= end
        ]
        return max(priorities, default=None)

    resolved_df = resolve_overlaps(frame(spark, RANGE_SCHEMA, ranges), "key", blocks)
    probes_df = frame(spark, "key string, day date", probes)
    joined_df = range_join_on_day(probes_df, resolved_df, "key", "day", blocks)
    assert collect_row_counts(joined_df) == Counter(
        (*probe, get_max_priority(*probe)) for probe in probes
    )


def test_date_bins_adapt_to_data_and_ignore_outliers(spark):
    outliers = [date(year, 1, 1) for year in (1, 2000, 5000)]
    days_df = frame(
        spark, "day date", zip([*map(day, range(3650, 4290))] * 10 + [*outliers, None])
    )
    bins = DateBins.of_days(days_df)
    assert (
        max(
            collect_row_counts(
                days_df.select(bins.number_of(F.col("day")).alias("block"))
            ).values()
        )
        == 640
    )
    assert (
        bins.cut(
            frame(spark, RANGE_SCHEMA, [("a", outliers[0], OPEN_END_DATE, 1)])
        ).count()
        == 13
    )


def test_overlapping_pairs_are_each_found_once(spark):
    ranges = generate_random_ranges(60)
    pairs_df = find_overlapping_pairs(
        frame(spark, RANGE_SCHEMA, ranges), "key", "claim"
    )
    id_columns = ("earlier.claim", "later.claim")
    actual_df = pairs_df.select(F.least(*id_columns), F.greatest(*id_columns))
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        tuple(sorted((a[3], b[3])))
        for a, b in combinations([row for row in ranges if row[1]], 2)
        if a[0] == b[0] and max(a[1], b[1]) <= min(a[2], b[2])
    )


def test_period_ends_one_day_before_next_period_starts(spark):
    changes = [
        ("a", day(0), True),
        ("a", day(5), False),
        ("a", day(9), True),
        ("b", day(3), True),
    ]
    periods_df = build_periods(
        frame(spark, "key string, valid_from date, opens boolean", changes),
        "key",
        F.col("opens"),
    )
    assert collect_row_counts(
        periods_df, "valid_from", "valid_to", "is_current"
    ) == to_multiset(
        (day(0), day(8), False),
        (day(5), None, None),
        (day(9), OPEN_END_DATE, True),
        (day(3), OPEN_END_DATE, True),
    )


def test_calendar_starts_weeks_on_first_monday_and_uses_full_months(spark):
    date_range = DateRange(date(2025, 1, 22), date(2025, 2, 4))
    bound_columns = ("period_start", "period_end")
    assert calendar(spark, date_range, "day").count() == 14
    assert collect_row_counts(
        calendar(spark, date_range, "week"), *bound_columns
    ) == to_multiset(
        (date(2025, 1, 27), date(2025, 2, 2)), (date(2025, 2, 3), date(2025, 2, 9))
    )
    assert collect_row_counts(
        calendar(spark, date_range, "month"), *bound_columns
    ) == to_multiset(
        (date(2025, 1, 1), date(2025, 1, 31)), (date(2025, 2, 1), date(2025, 2, 28))
    )
    with pytest.raises(ValueError, match="fortnight"):
        calendar(spark, date_range, "fortnight")


def test_repeat_rows_handles_zero_and_large_counts(spark):
    counts = [0, 1, 10_000, 25_001]
    repeated_df = repeat_rows(
        frame(spark, "n long, copies long", zip(counts, counts)), "copies"
    )
    assert collect_row_counts(repeated_df) == Counter({(n,): n for n in counts})


def test_deduplicate_keeps_one_whole_row_and_ranks_nulls_lowest(spark):
    rows = [("a", 1, "z"), ("a", 2, None), ("b", 1, None), ("b", 1, ""), (None, 9, "x")]
    deduplicated_df = deduplicate_by_key(
        frame(spark, "k string, n int, v string", rows), ["k"], ["n", "v"]
    )
    assert collect_row_counts(deduplicated_df) == to_multiset(
        ("a", 2, None), ("b", 1, "")
    )


@pytest.mark.parametrize("largest", [None, 3000])
def test_row_numbers_are_consecutive_in_skewed_group(spark, largest):
    rng = Random(5)
    choice = rng.choice
    rows = [(choice("hhhhhhabc"), choice([7, rng.randrange(99)])) for _ in range(3000)]
    numbered_df = add_row_numbers(
        frame(spark, "g string, v int", rows), ["g"], ["v"], largest
    )
    groups = {
        name: sorted(value for group, value in rows if group == name) for name in "habc"
    }
    assert collect_row_counts(numbered_df) == Counter(
        (name, value, row_number, len(values))
        for name, values in groups.items()
        for row_number, value in enumerate(values, start=1)
    )


def test_range_partition_spreads_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(40_000, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, 7, id) AS v"
    )
    partition_sizes_df = (
        range_partition(skewed_df, ["v"]).groupBy(F.spark_partition_id()).count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 10_000


def test_join_dimension_uses_skew_join_when_too_large_to_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    fact_df = spark.range(100_000, numPartitions=8).selectExpr(
        "IF(id % 9 > 0, 0, id) AS k", "id"
    )
    dim_df = spark.range(1000).groupBy(F.expr("id % 500").alias("k")).count()
    above_threshold = BROADCAST_ROWS + 1
    assert "skew=true" in get_final_plan(
        join_dimension(fact_df, dim_df, "k", dimension_rows=above_threshold)
    )
    assert "BroadcastHashJoin" in get_final_plan(
        join_dimension(fact_df, dim_df, "k", dimension_rows=500)
    )


def test_wide_rows_over_byte_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 20_000)
    wide_df = spark.range(1000, numPartitions=1).selectExpr(
        "id", "sha2(string(id), 512) AS text"
    )
    assert "Broadcast" not in get_final_plan(
        spark.range(10**4).join(materialize_with_join_hint(wide_df), "id")
    )


@pytest.mark.parametrize("sizes", [(), (7, 150)])
def test_compounding_matches_sequential_loop_for_any_block_size(spark, sizes):
    rng = Random(2)
    rows, expected = [], {}
    for key, start, length in [
        ("long", 2.5, 3000),
        ("negative", -3.0, 20),
        ("single", 0.4, 1),
    ]:
        value = start
        for step in range(1, length + 1):
            factor = -0.5 if step in (1, 121) else rng.choice([1.09, 1.05, 0.91, 1.0])
            value = max(0.39, value * factor)
            rows.append((key, step, start, factor))
            expected[key, step] = value
    steps_df = frame(
        spark, "key string, step_no long, start double, factor double", rows
    )
    result = compound_with_floor(steps_df, "key", 0.39, 3000, *sizes).collect()
    actual = {(row.key, row.step_no): row.value for row in result}
    assert actual == expected


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = Random(4).sample(range(100, 228), 128)
    edges = [
        *zip(chain, chain[1:]),
        *((999, spoke) for spoke in range(300, 500)),
        (1, 1),
        (3, 2),
    ]
    components_df = connected_components(
        frame(spark, "a int, b int", edges * 2), "a", "b"
    )
    expected = {node: 100 for node in range(101, 228)} | {
        node: 300 for node in range(301, 500)
    }
    assert collect_row_counts(components_df) == Counter(
        (expected | {999: 300, 3: 2}).items()
    )


def test_least_squares_with_fixed_effects_matches_numpy(spark):
    rng = np.random.default_rng(1)
    level = rng.integers(3, size=400)
    x = rng.normal(50, 2, (400, 3))
    y = x @ [1.5, -2, 0.1] + 10 * level + rng.normal(size=400)
    rows = zip(level.tolist(), *x.T.tolist(), y.tolist())
    df = frame(spark, "level int, a double, b double, c double, y double", rows)
    fit = fit_least_squares(df, [], "y", ["a", "b", "c"], levels=["level"]).first()
    solution, squared_error, *_ = np.linalg.lstsq(np.hstack([x, np.eye(3)[level]]), y)
    assert [fit.a, fit.b, fit.c] == approx(solution[:3])
    assert fit.rmse == approx(np.sqrt(squared_error[0] / 400))


def test_least_squares_distinguishes_perfect_fits_from_singular_systems(spark):
    rows = [("perfect", x / 7, x % 3 / 1, 1 + 2 * x / 7 - x % 3) for x in range(50)]
    rows += [("collinear", x / 7, 3 * x / 7 + 1, x % 4 / 1) for x in range(50)]
    rows += [("constant", 0.1, x / 7, x % 4 / 1) for x in range(50)]
    df = frame(spark, "g string, a double, b double, y double", rows).repartition(5)
    fits_df = fit_least_squares(df, ["g"], "y", ["a", "b"]).select(
        "g", "a", "b", "intercept", "rmse"
    )
    assert {name: tuple(fit) for name, *fit in fits_df.collect()} == {
        "perfect": (approx(2), approx(-1), approx(1), 0),
        "collinear": (None,) * 4,
        "constant": (None,) * 4,
    }


def test_poisson_regression_recovers_large_coefficients_and_returns_none_if_singular(
    spark,
):
    grid = [(a / 4, b / 1) for a in range(-8, 9) for b in (0, 1)]
    rows = [("steep", a, b, 2 * float(np.exp(1 + 5 * a - 3 * b)), 2.0) for a, b in grid]
    rows += [("collinear", a, 2 * a, 3.0, 1.0) for a, _ in grid]
    rows += [("constant", a, 0.0, 3.0, 1.0) for a, _ in grid]
    df = frame(
        spark, "g string, a double, b double, events double, exposure double", rows
    )
    assert fit_poisson_regression(df, "g", ["a", "b"]) == {
        "steep": approx([1, 5, -3]),
        "collinear": None,
        "constant": None,
    }


def test_poisson_regression_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(poisson, "MAX_PASSES", 1)
    rows = [("slow", a / 1, float(np.exp(a)), 1.0) for a in range(5)]
    df = frame(spark, "g string, a double, events double, exposure double", rows)
    with pytest.raises(poisson.ConvergenceError, match="slow"):
        fit_poisson_regression(df, "g", ["a"])


def test_fixed_effects_poisson_matches_dummy_variable_fit(spark):
    rng = np.random.default_rng(4)
    level = rng.integers(5, size=2000)
    x = rng.normal(size=(2000, 2))
    events = rng.poisson(np.exp(x @ [0.5, -0.2] + level - 3))
    rows = zip(level.tolist(), *x.T.tolist(), events.tolist())
    df = frame(spark, "level int, a double, b double, events int", rows).selectExpr(
        "*", "'all' AS g", "1D AS exposure", "1D AS weight"
    )
    actual = poisson.fit_fixed_effects_poisson(df, "g", "level", ["a", "b"], ridge=0.0)[
        "all"
    ]

    design = np.hstack([x, np.eye(5)[level]])
    coefficients = np.zeros(7)
    for _ in range(30):
        mean = np.exp(design @ coefficients)
        covariance = np.linalg.inv(design.T * mean @ design)
        coefficients += covariance @ design.T @ (events - mean)
    assert actual.values == approx(coefficients[:2])
    assert actual.errors == approx(np.sqrt(np.diag(covariance))[:2], rel=0.05)


def test_k_means_finds_separated_clusters_and_numbers_them_by_lowest_id(spark):
    rng = Random(1)
    centers = [(0, 0), (9, 0), (0, 9), (9, 9)]
    rows = [(n, *(c + rng.random() / 9 for c in centers[n % 4])) for n in range(200)]
    result_df = k_means(
        frame(spark, "id int, x double, y double", rows), "id", ["x", "y"], 4, 0.001
    )
    assert collect_row_counts(result_df, "id", "cluster") == Counter(
        (n, n % 4 + 1) for n in range(200)
    )


def test_k_means_caps_cluster_count_at_distinct_points(spark):
    points_df = frame(
        spark, "id int, x double", [(n, 0.1 if n % 3 else 0.7) for n in range(30)]
    )
    result_df = k_means(points_df, "id", ["x"], 4, 0.001)
    assert set(collect_row_counts(result_df, "x", "cluster")) == {(0.7, 1), (0.1, 2)}


def test_batches_cover_every_row_once_in_time_order(spark):
    df = frame(spark, "n int, at timestamp", [(n, at(n // 2)) for n in range(12)])
    batches = [
        sorted(n for (n,) in collect_row_counts(batch, "n"))
        for batch in split_by_time(df, "at", 3)
    ]
    assert batches == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9, 10, 11]]
