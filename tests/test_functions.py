"""Tests for column expressions against plain Python reference implementations."""

from __future__ import annotations

import csv
import io
import re
from contextlib import suppress
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.tables import frame
from tillhouse.functions.casts import DATE, EUROS, FLAG, DecimalCast
from tillhouse.functions.csv import BACKSLASH_ESCAPES, DOUBLED_QUOTES
from tillhouse.functions.dates import count_trading_days, week_start
from tillhouse.functions.money import clip_lower, shelf_price
from tillhouse.functions.text import format_bytes, id_sort_key, format_padded_id


def evaluate(spark, expression, schema, rows):
    return [
        value for (value,) in frame(spark, schema, rows).select(expression).collect()
    ]


def evaluate_on_strings(spark, expression, texts):
    return evaluate(spark, expression, "text string", [(text,) for text in texts])


def test_decimal_cast_matches_python_decimal_on_short_strings(spark):
    def parse_decimal(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        if abs(Decimal(text)) >= Decimal("99.95"):
            return None
        return Decimal(text).quantize(Decimal("0.1"), ROUND_HALF_UP)

    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("059.e- ", repeat=length)
    ]
    actual = evaluate_on_strings(spark, F.expr(DecimalCast(3, 1).read("text")), texts)
    assert dict(zip(texts, actual)) == {text: parse_decimal(text) for text in texts}


def test_decimal_cast_edge_cases(spark):
    cases = {
        "2.675": "2.68",
        "-2.675": "-2.68",
        "2.67499999999999999999": "2.67",
        "+1E2": "100",
        "0" * 60 + "1": "1",
        "99999999.994": "99999999.99",
        "1e-99999999": "0",
        "0e400": "0",
    }
    invalid_inputs = [
        "99999999.995",
        "1e99999999999",
        "3,10",
        "١٢",
        "\t1",
        "1\n",
        "1d",
        "NaN",
        None,
    ]
    actual = evaluate_on_strings(
        spark, F.expr(EUROS.read("text")), [*cases, *invalid_inputs]
    )
    assert actual == [*map(Decimal, cases.values()), *[None] * len(invalid_inputs)]


def test_date_cast_accepts_only_valid_full_iso_dates(spark):
    valid_dates = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid_dates = [
        "2025-02-29",
        "2024",
        "2024-07",
        "2024-7-01",
        "2024-07-01 ",
        "2024-07-01\n",
    ]
    invalid_dates += ["2024-07-01T00", "0000-01-01", "+2024-07-01", "01.07.2024"]
    actual = evaluate_on_strings(
        spark, F.expr(DATE.read("text")), valid_dates + invalid_dates
    )
    assert actual == [
        *map(date.fromisoformat, valid_dates),
        *[None] * len(invalid_dates),
    ]


def test_date_cast_matches_python_on_generated_suffixes(spark):
    def parse_date(text):
        with suppress(ValueError):
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"2024-\d\d-\d\d", text)
                else None
            )

    texts = ["2024" + "".join(chars) for chars in product("01- T", repeat=6)]
    assert evaluate_on_strings(spark, F.expr(DATE.read("text")), texts) == list(
        map(parse_date, texts)
    )


def test_flag_cast_rounds_to_one_digit_and_compares_to_one(spark):
    cases = {
        "1": True,
        "1.0": True,
        "0.5": True,
        "0": False,
        "2": False,
        "10": None,
        None: None,
    }
    assert evaluate_on_strings(spark, F.expr(FLAG.read("text")), cases) == list(
        cases.values()
    )


def test_shelf_price_matches_numpy_float_rounding(spark):
    cases = list(product(range(1, 3000), (0, 10, 15, 20, 25)))
    rows = [(Decimal(cents) / 100, Decimal(discount)) for cents, discount in cases]
    price_expr = shelf_price(F.col("list"), F.col("pct")).cast("double")
    expected = [
        np.round(cents / 100 * (1 - discount / 100), 2) for cents, discount in cases
    ]
    assert (
        evaluate(spark, price_expr, "list decimal(10,2), pct decimal(5,2)", rows)
        == expected
    )


def test_clip_lower_preserves_nulls(spark):
    clipped_expr = clip_lower(F.col("x"), F.lit(0.29))
    assert evaluate(spark, clipped_expr, "x double", [(0.1,), (1.0,), (None,)]) == [
        0.29,
        1.0,
        None,
    ]


@pytest.mark.parametrize(
    "origin", [date(1, 1, 8), date(1969, 12, 20), date(2024, 7, 1)]
)
def test_trading_days_and_week_starts(spark, origin):
    days = [origin + timedelta(days=offset) for offset in range(30)]
    date_ranges = [(start, stop) for start in days for stop in days if start <= stop]
    struct_expr = F.struct(
        count_trading_days(F.col("first"), F.col("stop")), week_start("first")
    )
    assert evaluate(spark, struct_expr, "first date, stop date", date_ranges) == [
        (
            sum(start <= day < stop and day.isoweekday() != 7 for day in days),
            start - timedelta(days=start.weekday()),
        )
        for start, stop in date_ranges
    ]


def test_format_bytes_uses_base_1024_and_rounds_half_to_even(spark):
    cases = {
        0: "0.0 B",
        1023: "1023.0 B",
        1280: "1.2 KB",
        1792: "1.8 KB",
        1024**2 - 1: "1024.0 KB",
        1024**3: "1.0 GB",
        2048 * 1024**4: "2048.0 TB",
    }
    actual = evaluate(spark, format_bytes(F.col("n")), "n long", zip(cases))
    assert actual == list(cases.values())


def test_padded_ids_are_not_truncated_and_sort_numerically(spark):
    ids = evaluate(
        spark,
        format_padded_id("PR", F.col("n"), 5),
        "n long",
        zip([1, 99_999, 100_000]),
    )
    assert ids == ["PR00001", "PR99999", "PR100000"]
    sorted_df = frame(spark, "id string", zip([*ids[::-1], None])).orderBy(
        id_sort_key(F.col("id"))
    )
    assert [row.id for row in sorted_df.collect()] == [None, *ids]


RECORDS = st.lists(
    st.lists(st.text('a ,"\\ä🍺', max_size=5), min_size=2), min_size=30, max_size=60
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(records=RECORDS)
def test_both_csv_dialects_round_trip(spark, records):
    def escape_field(field):
        return (
            '"' + re.sub(r'(["\\])', r"\\\1", field) + '"'
            if re.search('[",]', field)
            else field
        )

    csv_buffer = io.StringIO()
    csv.writer(csv_buffer).writerows(records)
    lines_by_dialect = {
        DOUBLED_QUOTES: csv_buffer.getvalue().splitlines(),
        BACKSLASH_ESCAPES: [",".join(map(escape_field, record)) for record in records],
    }
    for dialect, lines in lines_by_dialect.items():
        assert (
            evaluate_on_strings(spark, dialect.split(F.col("text")), lines) == records
        )


def test_csv_split_returns_null_only_for_unclosed_quotes(spark):
    cases = {
        'a,"b': None,
        '"a\\",b': None,
        '"a"b,"c,d" ': ["ab", "c,d "],
        '5" disk,"\\x"': ['5" disk', "\\x"],
    }
    assert evaluate_on_strings(
        spark, BACKSLASH_ESCAPES.split(F.col("text")), cases
    ) == list(cases.values())


def test_csv_split_and_field_count_match_python_csv_reader_on_short_lines(spark):
    def parse_line(line):
        # Detect an unclosed quote: it makes the reader merge the next line into the same record.
        records = list(csv.reader([line, "next"]))
        return (records[0], len(records[0])) if len(records) == 2 else (None, None)

    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    text_col = F.col("text")
    struct_expr = F.struct(
        DOUBLED_QUOTES.split(text_col), DOUBLED_QUOTES.count_fields(text_col)
    )
    assert evaluate_on_strings(spark, struct_expr, lines) == list(
        map(parse_line, lines)
    )
