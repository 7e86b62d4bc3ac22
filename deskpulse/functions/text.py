"""Text cleaning expressions shared by the staging models and reports.

All helpers return JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation and never round-trip through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points that trimming removes from both ends of a value:
# tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad .. hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space.
WHITESPACE_CODE_POINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE = "".join(chr(cp) for cp in WHITESPACE_CODE_POINTS)

# The same set as a DuckDB string expression, for reference SQL.
WHITESPACE_SQL = "(" + " || ".join(f"chr({cp})" for cp in WHITESPACE_CODE_POINTS) + ")"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, keeping case."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def trim_lower(c: Column | str) -> Column:
    """Trim Unicode white space, then lower-case (used for emails and names)."""
    return F.lower(trim_ws(c))


def email_domain(c: Column | str) -> Column:
    """Text after the last ``@``; null when the value is null or has no ``@``."""
    c = _col(c)
    return F.when(c.contains("@"), F.substring_index(c, "@", -1))


def plain_decimal_text(c: Column | str, scale: int = 2) -> Column:
    """Render a number as plain decimal text without trailing zeros or point.

    ``12.0`` becomes ``12``, ``1.50`` becomes ``1.5``; no exponent is ever used,
    because the value goes through a fixed-point decimal first.
    """
    text = _col(c).cast(f"decimal(38,{scale})").cast("string")
    if scale == 0:
        return text
    stripped = F.regexp_replace(text, r"0+$", "")
    stripped = F.regexp_replace(stripped, r"\.$", "")
    return F.when(stripped == "-0", F.lit("0")).otherwise(stripped)
