"""Text forms used in the XML document: escaping, timestamps, coordinates, numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Attribute-value escapes, in the order they are applied (ampersand first).
ATTRIBUTE_ESCAPES = [
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ('"', "&quot;"),
    ("\n", "&#10;"),
    ("\r", "&#13;"),
    ("\t", "&#9;"),
]


def escape_attribute(c: Column | str) -> Column:
    """Escape text for a double-quoted XML attribute value. Apostrophes stay."""
    out = _col(c)
    for raw, ref in ATTRIBUTE_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(ref))
    return out


def format_timestamp(c: Column | str) -> Column:
    """YYYY-MM-DDTHH:MM:SSZ with fractions cut, independent of the session time zone.

    The value is cast to text, which for TIMESTAMP_NTZ involves no zone, and the
    first 19 characters are kept.
    """
    text = _col(c).cast("timestamp_ntz").cast("string")
    return F.concat(F.replace(F.substring(text, 1, 19), F.lit(" "), F.lit("T")), F.lit("Z"))


def format_fixed7(c: Column | str) -> Column:
    """Fixed-point integer (degrees times 10^7) as decimal text with exactly seven places.

    Integer arithmetic only: 538500000 -> 53.8500000, -1 -> -0.0000001.
    """
    v = _col(c).cast("bigint")
    a = F.abs(v)
    text = F.concat(
        F.when(v < 0, F.lit("-")).otherwise(F.lit("")),
        (a / F.lit(10_000_000)).cast("bigint").cast("string"),
        F.lit("."),
        F.lpad((a % F.lit(10_000_000)).cast("string"), 7, "0"),
    )
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(text)


def member_type_name(c: Column | str) -> Column:
    """'Node', 'Way', 'Relation' to lower case; NULL for anything else."""
    t = _col(c)
    return (
        F.when(t == "Node", F.lit("node"))
        .when(t == "Way", F.lit("way"))
        .when(t == "Relation", F.lit("relation"))
        .otherwise(F.lit(None).cast("string"))
    )


def shortest_text(x: float | None) -> str | None:
    """Shortest round-trip decimal text of a double, positional, no trailing '.0'."""
    if x is None:
        return None
    if np.isnan(x):
        return "NaN"
    if np.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    return np.format_float_positional(float(x), unique=True, trim="-")


def _shortest_positional(values: pd.Series) -> pd.Series:
    return values.map(lambda x: None if x is None else shortest_text(x))


@F.pandas_udf(T.StringType())
def _double_text_udf(values: pd.Series) -> pd.Series:
    return _shortest_positional(values)


def double_text(c: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double, without exponent and
    without a trailing '.0' (27 not 27.0; 0.0001 not 1.0E-4); NaN written NaN.

    The JVM's double-to-text is not always shortest before Java 19, so this one
    scalar goes through an Arrow-batched pandas function; it is used on request
    boxes only, never on table rows.
    """
    v = _col(c)
    return F.when(v.isNull(), F.lit(None).cast("string")).when(F.isnan(v), F.lit("NaN")).otherwise(
        _double_text_udf(v)
    )
