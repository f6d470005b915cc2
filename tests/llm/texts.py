"""Synthetic texts and small corpus tables for testing the text operators."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.tables import frame, get_sample_folder
from tillhouse.llm.corpus import SCHEMAS
from tillhouse.sources.tables import table_path
from tillhouse.specs import render_spec_sql

SYLLABLES = {
    "aa": "ba ko mi tu ra ne so li da pe gu fo".split(),
    "zz": "schw ütz ärk pfl ösch zwy xth qué çoi ñez ğıl vrh".split(),
}
# Synthetic edge cases: null, blank, control characters, non-ASCII and very long strings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !!",
    "a\x00b\u00a0c\u2028d \x85e",
    "ÄÖ äö İ \N{KELVIN SIGN} 🍺 𠀀 日本語",
    "one line\r\none line\n\n \n \none line\n",
    "z" * 200_000,
    "same " * 50_000,
]


def words(seed: object, count: int, language: str = "aa") -> list[str]:
    rng = Random(str(seed))
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def prose(seed: object, count: int = 100, language: str = "aa") -> str:
    return " ".join(words(seed, count, language))


def replace_random_words(
    original: list[str], num_replacements: int, seed: object
) -> list[str]:
    """Return a copy of `original` with `num_replacements` randomly chosen words replaced."""
    indices = set(Random(str(seed)).sample(range(len(original)), num_replacements))
    return [
        f"new{seed}x{index}" if index in indices else word
        for index, word in enumerate(original)
    ]


def documents(spark: SparkSession, rows: Iterable[str | None | tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text, lang, source) rows or auto-numbered texts."""
    full_rows = [
        row if isinstance(row, tuple) else (doc_id, row, "aa", "web")
        for doc_id, row in enumerate(rows)
    ]
    return frame(
        spark,
        SCHEMAS["documents"],
        [(*row, len(row[1] or "") or None) for row in full_rows],
    )


def write_data_folder(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), table_path(str(folder), name))
    return str(folder)


def read_sample_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(table_path(get_sample_folder(scale), name)).to_pylist()


def run_reference_sql(statement_name: str, data_dir: str) -> pa.Table:
    """Run one of the package's SQL statements in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(path := table_path(data_dir, name)).exists():
                connection.sql(f"CREATE VIEW {name} AS FROM '{path}'")
        return connection.sql(render_spec_sql(statement_name)).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
