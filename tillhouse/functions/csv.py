"""Column expressions that split CSV lines and reject malformed ones.

Spark's CSV reader applies one header to all files and silently repairs broken quoting. Column order
varies by sender and malformed lines must be quarantined, so files are read as text and split here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dialect:
    """Quoting and escaping rules for comma-separated fields with optional double quotes.

    A field is quoted only if it starts with a quote. Text after the closing quote is preserved.
    """

    quoted_text: str
    escape: str

    def split(self, line: Column) -> Column:
        """Split `line` into unquoted fields, or return null if a quoted field is unterminated."""
        fields = F.regexp_extract_all(_append_delimiter(line), F.lit(self._field), 1)
        return F.when(~line.contains('"'), F.split(line, ",")).when(
            self._is_closed(line), F.transform(fields, self._unquote)
        )

    def count_fields(self, line: Column) -> Column:
        """Count the fields in `line`. Much cheaper than taking the size of `split(line)`."""
        comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
        return F.when(~line.contains('"'), comma_count + 1).when(
            self._is_closed(line),
            F.regexp_count(_append_delimiter(line), F.lit(self._field)),
        )

    @property
    def _field(self) -> str:
        return f'(?s)((?:"{self.quoted_text}"|(?!"))[^,]*+),'

    def _is_closed(self, line: Column) -> Column:
        return _append_delimiter(line).rlike(rf"^(?:{self._field})++\z")

    def _unquote(self, field: Column) -> Column:
        pattern = f'(?s)^"({self.quoted_text})"(.*)'
        content, suffix = (F.regexp_extract(field, pattern, group) for group in (1, 2))
        unquoted = F.concat(F.regexp_replace(content, self.escape, "$1"), suffix)
        return F.when(field.startswith('"'), unquoted).otherwise(field)


def _append_delimiter(line: Column) -> Column:
    return F.concat(line, F.lit(","))


BACKSLASH_ESCAPES = Dialect(quoted_text=r'(?:[^"\\]++|\\.)*+', escape=r'\\(["\\])')
DOUBLED_QUOTES = Dialect(quoted_text=r'(?:[^"]++|"")*+', escape=r'"(")')
