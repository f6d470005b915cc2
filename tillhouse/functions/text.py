"""Formatting helpers for IDs and byte sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIZE_UNITS = ("B", "KB", "MB", "GB", "TB")


def format_padded_id(prefix: str, number: Column, width: int) -> Column:
    """Zero-pad `number` to `width` digits and prepend `prefix`. Unlike `lpad`, never truncates."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", number))


def id_sort_key(identifier: Column) -> Column:
    """Return a (length, ID) sort key so that PR100000 follows PR99999. Null IDs sort first."""
    return F.struct(F.length(identifier).alias("length"), identifier.alias("id"))


def format_bytes(num_bytes: Column) -> Column:
    """Format a byte count in base-1024 units, such as `1.2 KB`, rounding half to even."""

    def format_in_unit(exponent: int) -> Column:
        value = F.bround(num_bytes / float(1024**exponent), 1).cast("decimal(20,1)")
        return F.concat(value.cast("string"), F.lit(f" {_SIZE_UNITS[exponent]}"))

    max_exponent = len(_SIZE_UNITS) - 1
    cases = [
        F.when(num_bytes < 1024 ** (exponent + 1), format_in_unit(exponent))
        for exponent in range(max_exponent)
    ]
    return F.coalesce(*cases, format_in_unit(max_exponent))
