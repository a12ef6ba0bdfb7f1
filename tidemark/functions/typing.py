"""Typing of text fields the way a pandas CSV read would see them.

Hourly files arrive as text.  A field whose whole text is one of pandas'
default missing-value tokens reads as NULL; an integer field must be an
optional sign and ASCII digits (surrounding spaces allowed) inside the signed
64-bit range.  Anything else is rejected with a reason instead of being
silently coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# pandas' default missing-value tokens (read_csv na_values), matched whole and case-sensitively.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

INTEGER_TEXT = r"^[+-]?[0-9]+\z"

NOT_INTEGER = "not_integer"
OUT_OF_RANGE = "out_of_range"


def is_missing(text: Column) -> Column:
    """True when the field is NULL or exactly a missing-value token."""
    return text.isNull() | text.isin(*MISSING_TOKENS)


def missing_to_null(text: Column) -> Column:
    """The text itself, or NULL for a missing-value token; no trimming or folding."""
    return F.when(~is_missing(text), text)


def integer_text(text: Column, type_name: str = "bigint", trim_spaces: bool = True) -> Column:
    """Integer value of ``[+-]digits`` text within the type's range, else NULL."""
    body = F.btrim(text, F.lit(" ")) if trim_spaces else text
    return F.when(body.rlike(INTEGER_TEXT), body.try_cast(type_name))


def integer_reject_reason(text: Column) -> Column:
    """Why a non-missing value text is not a 64-bit integer; NULL when it types cleanly."""
    body = F.btrim(text, F.lit(" "))
    digits = body.rlike(INTEGER_TEXT)
    return (F.when(is_missing(text), F.lit(None).cast("string"))
            .when(digits & body.try_cast("bigint").isNotNull(), F.lit(None).cast("string"))
            .when(digits, F.lit(OUT_OF_RANGE))
            .otherwise(F.lit(NOT_INTEGER)))
