"""CSV record text built with column expressions.

A field is written unchanged unless it holds a comma, a double quote, CR or
LF; then it is enclosed in double quotes with inner quotes doubled.  Leading
and trailing spaces stay.  Building records as text keeps the quoting rules
exact and independent of a writer's defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def csv_field(value: Column) -> Column:
    text = value.cast("string")
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def csv_record(*values: Column) -> Column:
    return F.concat_ws(",", *[csv_field(v) for v in values])


def csv_header(*names: str) -> str:
    return ",".join(names)
