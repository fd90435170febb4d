"""General-purpose numeric and string expressions."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = "".join(
    character
    for character in map(chr, range(0x3001))
    if unicodedata.category(character) == "Zs"
)


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods such as ``agg`` that don't accept strings."""
    return [expr(expression) for expression in expressions]


def round_scaled(value: str, decimals: int) -> str:
    """Scale a double, round it to an integer (half away from zero) and scale it back.

    This rounds the binary value. Spark's built-in ``round`` uses the shortest decimal
    representation, so it rounds 1.005 up to 1.01 even though the double is just below 1.005.
    """
    return f"(round(({value}) * 1e{decimals}) / 1e{decimals})"


def strip_spaces(text: str) -> str:
    """Trim leading and trailing Unicode space separators.

    Nearly all input is ASCII, where plain ``trim`` is sufficient and several times faster.
    """
    is_ascii = f"length({text}) = octet_length({text})"
    return f"IF({is_ascii}, trim({text}), btrim({text}, '{SPACE_SEPARATORS}'))"


def trim_to_null(text: str) -> str:
    """Trim a string, returning null if the result is empty."""
    return f"nullif({strip_spaces(text)}, '')"
