"""Number reading and printing rules shared by the CSV jobs and exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest leading number a lenient parser accepts: optional white space and
# sign, then Infinity, or digits with an optional fraction (or a fraction
# alone) and an optional exponent with digits.
LEADING_NUMBER = r"^\s*([+-]?(?:Infinity|(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?))"

# A plain decimal number as the CSV writer prints it: sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?\d+(\.\d+)?\z"


def leading_number(cell: Column) -> Column:
    """The number formed by the cell's longest numeric prefix, or null."""
    text = F.regexp_extract(cell, LEADING_NUMBER, 1)
    inf = F.lit(float("inf"))
    return (F.when(text == "", F.lit(None).cast("double"))
            .when(text.endswith("Infinity"), F.when(text.startswith("-"), -inf).otherwise(inf))
            .otherwise(text.try_cast("double")))


def fixed(x: Column, decimals: int) -> Column:
    """``x`` rounded half up and printed with exactly ``decimals`` decimals; null stays null.

    Adding 0.0 turns a rounded negative zero into zero, so -0.04 prints 0.0.
    """
    return F.when(x.isNotNull(), F.format_string(f"%.{decimals}f", F.round(x, decimals) + F.lit(0.0)))


def csv_number_sql(x: str, decimals: int = 2) -> str:
    """SQL for the CSV cell of double ``x`` (SQL text): whole numbers bare, others with
    ``decimals`` decimals rounded half up, non-finite values spelled out, null empty."""
    return (f"CASE WHEN {x} IS NULL THEN '' "
            f"WHEN isnan({x}) OR abs({x}) = double('Infinity') THEN CAST({x} AS STRING) "
            f"WHEN abs({x}) >= 9.2e18D THEN format_string('%.0f', {x}) "
            f"WHEN {x} = floor({x}) THEN CAST(CAST({x} AS BIGINT) AS STRING) "
            f"ELSE format_string('%.{decimals}f', round({x}, {decimals}) + 0D) END")


def csv_number(column: str, decimals: int = 2) -> Column:
    """The CSV cell of double column ``column`` (see :func:`csv_number_sql`)."""
    return F.expr(csv_number_sql("`" + column.replace("`", "``") + "`", decimals))
