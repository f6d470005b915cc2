"""Rules for casting raw strings to numbers, dates and booleans.

Spark's built-in casts are more lenient than the feed formats allow: they accept `2024-07` as a date
and non-ASCII digits as a number. The rules are SQL strings, so batch DataFrames, streams and
catalog views can share one definition.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

_NUMBER_PATTERN = (
    r"^ *+[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


class TextCast(ABC):
    """Base class for casts from a string to a target type."""

    @abstractmethod
    def read_or_null(self, expr: str) -> str:
        """Return SQL that casts the SQL expression `expr`, yielding null if it is invalid."""

    @abstractmethod
    def failure_reason(self, expr: str) -> str:
        """Return SQL for the reason code of an `expr` that failed to cast."""

    def is_unreadable(self, expr: str) -> str:
        """Return a SQL predicate that is true if `expr` is non-null but cannot be cast."""
        return f"({expr} IS NOT NULL AND {self.read_or_null(expr)} IS NULL)"

    def read(self, column: str, strict: bool = False) -> str:
        """Return SQL that casts `column`. Invalid values become null, or raise if `strict`."""
        cast_expr = self.read_or_null(column)
        if not strict:
            return cast_expr
        error_expr = f"raise_error(concat('Unreadable {column}: ', {column}))"
        return f"CASE WHEN {column} IS NOT NULL THEN coalesce({cast_expr}, {error_expr}) END"


@dataclass(frozen=True)
class DecimalCast(TextCast):
    """Cast a string to a decimal, rounding half away from zero.

    The sign, decimal point, exponent and surrounding spaces are optional.
    """

    precision: int
    scale: int

    def read_or_null(self, expr: str) -> str:
        target_type = f"DECIMAL({self.precision}, {self.scale})"
        # Fast path: Spark's cast is exact for short ASCII strings that start and end with a digit.
        # This covers nearly all values, and skipping the regex cuts staging time by a third.
        use_fast_path = (
            f"octet_length({expr}) = least(length({expr}), 7) "
            f"AND {expr} >= '0' AND {expr} < ':' AND {_ends_in_digit(expr)}"
        )
        # Short-circuit underflow: rescaling 1e-99999999 exactly would take minutes to return zero.
        guarded_expr = f"IF(try_cast({expr} AS DOUBLE) = 0, '0', {expr})"
        return (
            f"coalesce(IF({use_fast_path}, try_cast({expr} AS {target_type}), NULL), "
            f"IF({expr} RLIKE r'{_NUMBER_PATTERN}', try_cast({guarded_expr} AS {target_type}), NULL))"
        )

    def failure_reason(self, expr: str) -> str:
        return f"IF({expr} RLIKE r'{_NUMBER_PATTERN}', 'overflow', 'not_a_number')"


@dataclass(frozen=True)
class BooleanCast(DecimalCast):
    """Cast a single-digit number to a boolean that is true only for 1."""

    precision: int = 1
    scale: int = 0

    def read_or_null(self, expr: str) -> str:
        digit_expr = super().read_or_null(expr)
        return f"CASE {expr} WHEN '0' THEN false WHEN '1' THEN true ELSE {digit_expr} = 1 END"


@dataclass(frozen=True)
class DateCast(TextCast):
    """Cast a string to a date, accepting only valid dates in exact yyyy-MM-dd format."""

    def read_or_null(self, expr: str) -> str:
        matches_format = (
            f"octet_length({expr}) = 10 AND {expr} > '0001' AND instr({expr}, '-') = 5 "
            f"AND substr({expr}, 8, 1) = '-' AND {_ends_in_digit(expr)}"
        )
        return f"IF({matches_format}, try_cast({expr} AS DATE), NULL)"

    def failure_reason(self, expr: str) -> str:
        return "'not_a_date'"


def _ends_in_digit(expr: str) -> str:
    return f"contains('0123456789', substr({expr}, -1))"


EUROS = DecimalCast(10, 2)
UNITS = DecimalCast(10, 0)
PERCENT = DecimalCast(5, 2)
MEASUREMENT = DecimalCast(5, 1)
FLAG = BooleanCast()
DATE = DateCast()
