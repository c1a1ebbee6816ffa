"""General-purpose, non-spatial SQL expression helpers."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Sql = str

SCORE_DECIMALS = 6


def named(**exprs: Sql) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]


def to_column_exprs(**exprs: Sql) -> dict[str, Column]:
    """Convert SQL expressions to a name-to-column mapping for ``withColumns``."""
    return {name: F.expr(expr) for name, expr in exprs.items()}


def double(number: float) -> Sql:
    """Format a double literal; without the suffix, Spark would parse it as a decimal."""
    return f"{float(number)!r}D"


def text(value: str) -> Sql:
    """Format a string literal, hex-encoding anything but plain ASCII words to avoid escaping."""
    if re.fullmatch(r"[\w ]*", value, re.ASCII):
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def string_array(values: Iterable[str]) -> Sql:
    """Format strings as an array literal."""
    return f"cast(array({', '.join(map(text, values))}) AS array<string>)"


def is_in(column: Sql, values: Iterable[str]) -> Sql:
    """Build an ``IN`` predicate over strings that can be pushed down to the scan."""
    literals = ", ".join(map(text, values))
    return f"({column} IN ({literals}))" if literals else "false"


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``.

    Spark does no subexpression elimination inside array lambdas, so a value used twice is computed
    twice unless it is bound like this.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(**columns: Sql) -> Sql:
    """Build a select expression that evaluates expensive columns once ahead of a filter.

    Predicate pushdown would inline a plain column's expression into the filter and compute it
    twice. A generator acts as an optimization barrier.
    """
    if len(columns) == 1:
        [(name, value)] = columns.items()
        return f"explode(array({value})) AS {name}"
    fields = ", ".join(f"'{name}', {value}" for name, value in columns.items())
    return f"inline(array(named_struct({fields})))"


def total(value: Sql) -> Sql:
    """Build a sum aggregate that returns 0 for empty or all-null input."""
    return f"coalesce(sum({value}), 0D)"


def percent(part: Sql, whole: Sql) -> Sql:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is 0 or null."""
    return f"try_divide(100D * ({part}), {whole})"


def round_score(score: Sql) -> Sql:
    """Round a score to the precision used for ranking.

    Floating-point sums vary in their last bits with the order of addition. Without rounding,
    tie-breaking could depend on the input partitioning.
    """
    return f"round({score}, {SCORE_DECIMALS})"


def floor_div(value: Sql, divisor: Sql | int) -> Sql:
    """Divide and round towards negative infinity, including for negative values."""
    return f"floor(({value}) / ({divisor}))"
