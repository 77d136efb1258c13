"""Python values as SQL text, for expressions that are written in SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date, datetime

LiteralValue = str | int | float | date | datetime | None


def literal(value: LiteralValue) -> str:
    """SQL for a constant. A float is a double, and a datetime is a wall time without a zone.

    ``F.lit`` would read a datetime in the machine's time zone, and SQL reads 0.1 as a decimal.
    """
    match value:
        case None:
            return "NULL"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        case datetime():
            return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
        case date():
            return f"DATE'{value.isoformat()}'"
        case float():
            return f"{value}D" if math.isfinite(value) else f"double('{value}')"
        case int():
            return str(value)
    raise TypeError(f"{value!r} has no SQL literal")


def format_literals(values: Iterable[LiteralValue]) -> str:
    """Constants separated by commas, as in a list or an array."""
    return ", ".join(map(literal, values))
