"""A small synthetic dataset of edge cases, far dirtier than the real feeds.

Values are sampled from short lists so that key collisions, overlapping periods and ties are common.
"""

from __future__ import annotations

import json
import math
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from tests.tables import SALES_HEADER, at, make_delivery_rows, loaded
from tillhouse.domain import CATEGORIES, TRADING_DATE_RANGE

REGULAR_PRODUCTS = [f"P{number}" for number in range(1, 8)]
REGULAR_STORES = [f"S{number}" for number in range(1, 7)]
EDGE_CASE_PRODUCTS = ["p1", " P1", "", "Pä", "P\uffee", "P🍺", 'P,"1"\\', "P10", None]
EDGE_CASE_STORES = ["s1", "S1 ", "S\n2", "NULL", None]
PRODUCTS = [*REGULAR_PRODUCTS, *EDGE_CASE_PRODUCTS, "unknown"]
STORES = [*REGULAR_STORES, *EDGE_CASE_STORES, "unknown"]
BARCODES = ["401", "0401", "402", "403", "404", "405", "", None]
AMOUNTS = [
    "2.50",
    "2.5",
    "9.90",
    "2.675",
    " 3 ",
    "1e1",
    ".4",
    "0",
    "-1.5",
    "0.2",
    "4,99",
    "",
    None,
]
AMOUNTS += ["99999999.99", "99999999.995"]
UNITS = ["1", "3", "3.0", "2.5", "0", "-2", "400", "10000000000", "viele", "", None]
FLAGS = ["0", "1", "1.0", "2", "10", "J", None]
DISCOUNTS = [
    "10",
    "15",
    "20.0",
    "25",
    "12",
    "0.15",
    "0",
    "100",
    "-5",
    "150",
    "15%",
    "1500",
    None,
]
EXTREME_DATES = [
    "0001-01-01",
    "1582-10-10",
    "2000-01-01",
    "2024-06-30",
    "2026-07-05",
    "9999-12-31",
]
INVALID_DATES = [
    "2025-02-30",
    "2024-07",
    "31.07.2024",
    " 2024-07-01",
    "2024-7-1",
    "",
    None,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    tables = {
        "raw_products": _generate_products(rng),
        "raw_stores": _generate_stores(rng),
        "raw_price_history": _generate_price_history(rng),
        "raw_promotions": _generate_promotions(rng),
        "raw_pos_sales": _sales(rng),
        "raw_competitor_prices": _with_load_metadata(
            rng, [(text,) for text in _generate_quote_documents(rng)]
        ),
        "raw_weather": _with_load_metadata(
            rng, [(text,) for text in _generate_weather_documents(rng)]
        ),
        "store_assortment": [
            (rng.choice(STORES), rng.choice(PRODUCTS)) for _ in range(90)
        ],
        "price_changes": _generate_price_changes(rng),
        "landing_lines": _generate_landing_lines(rng),
        "file_listings": _generate_file_listings(rng),
        "raw_pickup_sales": _sales(Random(-seed - 1)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _date_at_offset(offset: int) -> date:
    return TRADING_DATE_RANGE.start + timedelta(days=offset)


def _random_date_string(rng: Random, step: int = 1) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(EXTREME_DATES + INVALID_DATES)
    return str(_date_at_offset(rng.randrange(-64, 800, step)))


def _random_date_range(rng: Random, max_days: int) -> tuple[str | None, str | None]:
    if rng.random() < 0.12:
        return _random_date_string(rng), _random_date_string(rng)
    start = rng.randrange(-64, 800, 4)
    return str(_date_at_offset(start)), str(
        _date_at_offset(start + rng.randrange(-1, max_days))
    )


def _with_load_metadata(rng: Random, rows: list[tuple]) -> list[tuple]:
    files = [
        "a.parquet",
        "sales/year=2024/month=07/b.parquet",
        "year=2025/month=13/c.parquet",
    ]
    duplicates = rng.sample(rows, len(rows) // 8)
    return [
        (*row, rng.choice(files), at(rng.randrange(3))) for row in rows + duplicates
    ]


def _generate_products(rng: Random) -> list[tuple]:
    choice = rng.choice
    names = [
        "Pils",
        ' "Alt", dunkel\\',
        "NULL",
        "",
        "two\nlines\r\n",
        "🍷" * 3000,
        None,
    ]
    categories = [*CATEGORIES, "bier", "Wein ", None]
    dirty_rows = [
        (
            choice(PRODUCTS[:-1]),
            choice(BARCODES),
            choice(names),
            choice(categories),
            choice(["A", "B", None]),
        )
        + (choice(["1 l", None]), choice(AMOUNTS), choice(AMOUNTS))
        for _ in range(50)
    ]
    valid_rows = [
        (
            product,
            BARCODES[index % 5],
            "Pils",
            CATEGORIES[index % 5],
            "A",
            "1 l",
            "1.5",
            "2.5",
        )
        for index, product in enumerate(REGULAR_PRODUCTS)
    ]
    linked_rows = [
        (f"C{(n // 2 * 7) % 20}", f"9{(n + 1) // 2}", *[None] * 6) for n in range(40)
    ]
    return _with_load_metadata(rng, dirty_rows + linked_rows) + loaded(5, *valid_rows)


def _generate_stores(rng: Random) -> list[tuple]:
    choice = rng.choice
    formats = ["Kompakt", "Standard", "XL"]
    regions = ["Berlin", "Brandenburg"]
    dirty_rows = [
        (
            choice(STORES[:-1]),
            choice(["Markt", None]),
            choice(["A", "B"]),
            choice([*regions, "Ost", None]),
        )
        + (choice([*formats, "xl", None]), _random_date_string(rng))
        for _ in range(30)
    ]
    valid_rows = [
        (
            store,
            "Markt",
            "A",
            regions[index % 2],
            formats[index % 3],
            str(_date_at_offset(index * 31 - 31)),
        )
        for index, store in enumerate(REGULAR_STORES)
    ]
    return _with_load_metadata(rng, dirty_rows) + loaded(5, *valid_rows)


def _generate_price_history(rng: Random) -> list[tuple]:
    dirty_rows = [
        (
            rng.choice(PRODUCTS + ["P1"] * 8),
            rng.choice(AMOUNTS),
            *_random_date_range(rng, 200),
        )
        for _ in range(200)
    ]
    valid_rows = [
        (product, "2.50", "2024-07-01", "9999-12-31")
        for product in ["C0", *REGULAR_PRODUCTS]
    ]
    return _with_load_metadata(rng, dirty_rows + valid_rows)


def _generate_promotions(rng: Random) -> list[tuple]:
    promo_ids = [f"PR{number}" for number in range(99_960, 100_040)] + [
        "",
        "pr1",
        None,
        None,
    ]
    rows = [
        (
            rng.choice(promo_ids),
            rng.choice(PRODUCTS + ["P1"] * 8),
            *_random_date_range(rng, 14),
        )
        + (rng.choice(DISCOUNTS),)
        for _ in range(300)
    ]
    return _with_load_metadata(rng, rows)


def _sales(rng: Random) -> list[tuple]:
    choice = rng.choice
    rows = []
    for store in REGULAR_STORES:
        for product in rng.sample(REGULAR_PRODUCTS, 3):
            gap_start = rng.randrange(700)
            for offset in range(730):
                if rng.random() < 0.4 and not gap_start <= offset < gap_start + 19:
                    price = choice([2.0, 2.25, 2.5, 2.75])
                    units = math.ceil(rng.expovariate(price / 12))
                    sale_date = str(_date_at_offset(offset))
                    rows.append(
                        (
                            sale_date,
                            store,
                            product,
                            str(units),
                            str(price),
                            choice("01"),
                        )
                    )
    corrected_keys = [row[:3] for row in rng.sample(rows, 300)]
    dirty_keys = [
        (_random_date_string(rng, 9), choice(STORES), choice(PRODUCTS))
        for _ in range(1200)
    ]
    rows += [
        (*key, choice(UNITS), choice(AMOUNTS), choice(FLAGS))
        for key in corrected_keys + dirty_keys
    ]
    return _with_load_metadata(rng, rows)


def _generate_quote_documents(rng: Random) -> list[str | None]:
    def make_record() -> dict:
        fields = {
            "competitor": rng.choice(["Rival", "RIVAL", 'Dö "x"', None]),
            "ean": rng.choice([*BARCODES, 401, "999"]),
            "price": rng.choice(
                [2.4, 2.675, 3, "2.2", "1e0", 0, -1, "n/a", None, True, [1]]
            ),
            "observed_at": _random_date_string(rng, 5),
            "Price": {"price": 1},
        }
        return dict(rng.sample(list(fields.items()), rng.choice([4, 5, 5])))

    documents = [
        {"source": "feed", "records": [make_record() for _ in range(250)]}
        for _ in range(6)
    ]
    documents += [
        {
            "source": 7,
            "records": [
                make_record(),
                None,
                3,
                "text",
                [make_record()],
                json.dumps(make_record()),
                {},
            ],
        },
        {"records": [make_record(), None]},
        {"source": {"name": "feed"}, "records": [make_record()]},
        {"source": "feed", "records": []},
        {"source": "feed", "records": None},
        {"source": "feed", "records": make_record()},
        {"Records": [make_record()]},
        [{"records": [make_record()]}],
        None,
    ]
    payloads = [
        json.dumps(document, ensure_ascii=rng.random() < 0.5) for document in documents
    ]
    malformed = [
        payloads[0][:-9],
        payloads[7] + " x",
        payloads[7] * 2,
        payloads[7].replace('"', "'"),
        "",
        None,
    ]
    return payloads + malformed


def _generate_weather_documents(rng: Random) -> list[str | None]:
    def make_document(days: list[str | None], length_delta: int) -> str:
        def make_readings(count: int) -> list[object]:
            dirty_values = [None, "3.25", "warm", 99999]
            return [
                (
                    rng.choice(dirty_values)
                    if rng.random() < 0.05
                    else rng.randrange(3000) / 100
                )
                for _ in range(count)
            ]

        daily = {
            "time": days,
            "temperature_2m_max": make_readings(len(days) + length_delta),
            "temperature_2m_min": make_readings(len(days) - length_delta),
            "precipitation_sum": make_readings(len(days)),
            "unit": "C",
        }
        return json.dumps({"daily": daily})

    days_with_gaps = [
        str(_date_at_offset(offset)) for offset in range(730) if offset % 97
    ]
    revised = make_document([_random_date_string(rng) for _ in range(60)], 3)
    incomplete = '{"daily": {"time": ["2024-07-01", 5, null], "precipitation_sum": 4}}'
    return [
        make_document(days_with_gaps, 0),
        revised,
        revised,
        revised[:-4],
        incomplete,
        '{"error": true}',
        None,
    ]


def _generate_price_changes(rng: Random) -> list[tuple]:
    prices = [Decimal(text) for text in ("2.50", "2.75", "0.00")] + [None]
    percentages = [Decimal(text) for text in ("5", "8.5", "-9", "0", "-3.33")] * 30
    percentages += [Decimal(-95), Decimal(-150), None]
    rows = [
        (
            change_id,
            rng.choice(PRODUCTS + ["P1"] * 30),
            rng.choice(
                [_date_at_offset(rng.randrange(-20, 800, 4))] * 20
                + [date(9999, 12, 31), None]
            ),
            rng.choice(prices),
            rng.choice(percentages),
            at(rng.randrange(5)),
        )
        for change_id in range(2000)
    ]
    return rows + rng.sample(rows, 100)


def _generate_landing_lines(rng: Random) -> list[tuple]:
    sale = "2024-07-01,S1,P1,3,2.50,0"
    dirty_sales = [
        sale,
        sale,
        "",
        "  ",
        SALES_HEADER,
        '"2024-08-02","S,1","P\\"1","","NULL","a\\\\"',
        '2024-07-03,"S""1",P\\1, 2.5 ,null,',
        '2024-07-04,S1,P1,3,"2.50,0',
        '2024-07-04,"S1" ,P1,3,2.50,0',
        "2024-07-05,S1,P1",
        sale + ",x",
        ",,,,,",
        "2024-07-06,S1,P🍺\tä,1,1,1",
    ]
    quotes = _generate_quote_documents(rng)
    weather = _generate_weather_documents(rng)
    pretty_json = json.dumps(json.loads(quotes[0]), indent=1)
    long_name = 'a\\"b, ' * 4000
    deliveries = [
        make_delivery_rows(
            "sales/pos_sales_2024_07.csv", 1, SALES_HEADER, *dirty_sales
        ),
        make_delivery_rows("sales/pos_sales_2024_07.csv", 2, SALES_HEADER, sale),
        make_delivery_rows(
            "sales/pos_sales_2024_07.csv",
            9,
            SALES_HEADER,
            *dirty_sales[1:],
            sale[:-1] + "1",
        ),
        make_delivery_rows("sales/pos_sales_2024_07_2.csv", 1, SALES_HEADER, sale),
        make_delivery_rows("sales/pos_sales_2024_07_2.csv", 8, SALES_HEADER),
        make_delivery_rows("sales/pos_sales_2024_08.csv", 1, SALES_HEADER),
        make_delivery_rows("sales/pos_sales_2024_08.csv", 8, SALES_HEADER, sale),
        make_delivery_rows(
            "sales/pos_sales_2024_09.csv",
            9,
            'STORE_ID,"Sale_Date",x,store_id',
            "S1,24,1,S2",
        ),
        make_delivery_rows("sales/pos_sales_2024_10.csv", 1, "", SALES_HEADER, sale),
        make_delivery_rows("sales/pos_sales_2024_11.csv", 1, '"' + SALES_HEADER, sale),
        make_delivery_rows("sales/pos_sales_2024_13.csv", 1, SALES_HEADER, sale),
        make_delivery_rows("sales/POS_SALES_2024_07.CSV", 1, SALES_HEADER, sale),
        make_delivery_rows("sales/_läuft [1]: 100%+*.csv", 1, SALES_HEADER, sale),
        make_delivery_rows("sales/old/pos_sales_2024_07.csv", 1, SALES_HEADER, sale),
        make_delivery_rows("sales/" + "я" * 125 + ".csv", 1, SALES_HEADER, sale),
        make_delivery_rows(
            "sales/pos_sales_2024_07_" + "7" * 230 + ".csv", 1, SALES_HEADER, sale
        ),
        make_delivery_rows("sales/pos_sales_2024_07.csv._COPYING_", 1, SALES_HEADER),
        make_delivery_rows("Ablage/" + "ü" * 120 + "/notes.txt", 1, "none"),
        make_delivery_rows("competitor/" + "я" * 125 + ".json", 1, quotes[7]),
        make_delivery_rows(
            "master/products.csv",
            1,
            "product_id,product_name,ean",
            f'P1,"{long_name}",0401',
        ),
        make_delivery_rows(
            "master/products_2.csv",
            1,
            "EAN,PRODUCT_ID,category",
            "0401,P1,bier",
            ",P2,",
        ),
        make_delivery_rows(
            "master/stores.csv", 1, "store_id,brand,region", "S1,A,Ost", "S1,B"
        ),
        make_delivery_rows("master/promotions.csv", 1, "promo_id"),
        make_delivery_rows("master/crates.csv", 1, "product_id", "P1"),
        *(
            make_delivery_rows(f"competitor/c {n}ö+.json", 1, text)
            for n, text in enumerate(quotes[5:-1])
        ),
        make_delivery_rows("competitor/pretty.json", 1, "{"),
        make_delivery_rows("competitor/pretty.json", 2, *pretty_json.splitlines()),
        make_delivery_rows("competitor/other.JSON", 1, quotes[7]),
        make_delivery_rows("weather/weather_berlin.json", 1, weather[0]),
        make_delivery_rows("weather/weather_berlin.json", 2, weather[1], ""),
        make_delivery_rows("weather/weather_potsdam.json", 3, weather[0]),
    ]
    return [line for lines in deliveries for line in lines]


def _generate_file_listings(rng: Random) -> list[tuple]:
    sizes = [0, 1023, 1024, 1280, 1792, 1048575, 5 * 1024**3, 1024**4, 3 * 1024**5]
    return [
        (area, folder, name, rng.choice(sizes), at(0))
        for area in ("source", "landing", "Source")
        for folder in ("master", "sales", "sales/old", "Sales", "weather")
        for name in (
            "a.csv",
            "A.csv",
            "b.CSV",
            "c.json",
            ".csv",
            *(f"{n}.csv" for n in range(20)),
        )
        if rng.random() < 0.6
    ]
