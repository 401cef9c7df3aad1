"""Text cleaning and formatting for exchange values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mandatory_text(c) -> Column:
    """Mandatory text: null becomes the empty string; nothing is trimmed."""
    return F.coalesce(_col(c), F.lit(""))


def optional_text(c) -> Column:
    """Optional text: the empty string becomes null; blanks stay."""
    return F.nullif(_col(c), F.lit(""))


def truncate_text(c, n: int) -> Column:
    """First ``n`` characters (code points as stored); null stays null."""
    return F.substring(_col(c), 1, n)


def strip_control_chars(c) -> Column:
    """Null or empty becomes null; otherwise every Unicode category-C character is removed.

    Category C covers control (Cc), format (Cf), surrogate (Cs), private use (Co) and
    unassigned (Cn) code points, line breaks included; "\\n" alone gives "".
    """
    return F.regexp_replace(optional_text(c), r"\p{C}", "")


def object_id(t_id, prefix: str = "ch", digits: int = 14) -> Column:
    """Exchange object id: ``prefix`` plus the number zero-padded to ``digits`` digits."""
    return F.format_string(f"{prefix}%0{digits}d", _col(t_id).cast("long"))


def number_text(c, suffix: str = "") -> Column:
    """A number as text with an optional unit suffix; null stays null (never the text 'None')."""
    text = _col(c).cast("string")
    return F.concat(text, F.lit(suffix)) if suffix else text


def pair_text(a, b, sep: str = " / ") -> Column:
    """Two values as "a / b"; null when either is null."""
    return F.concat(_col(a).cast("string"), F.lit(sep), _col(b).cast("string"))


def tri_state(c, when_true: str, when_false: str, when_null: str) -> Column:
    """Three-valued boolean to an enumeration value."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(when_null)).when(c, F.lit(when_true)).otherwise(F.lit(when_false))


def recode(c, mapping: dict, default=None) -> Column:
    """Inline code map; unmapped values take ``default`` (null when None)."""
    c = _col(c)
    expr = None
    for key, value in mapping.items():
        expr = (F.when(c == F.lit(key), F.lit(value)) if expr is None
                else expr.when(c == F.lit(key), F.lit(value)))
    fallback = F.lit(default) if default is not None else F.lit(None)
    return fallback if expr is None else expr.otherwise(fallback)


def fallback_text(c, fallback: str) -> Column:
    """Null or empty text replaced by ``fallback`` (such as "andere" or "unknown")."""
    return F.coalesce(optional_text(c), F.lit(fallback))


def exchange_date(c) -> Column:
    """Timestamp or date as exchange date text ``yyyyMMdd``; null stays null."""
    return F.date_format(_col(c), "yyyyMMdd")


def parse_exchange_date(c) -> Column:
    """Exchange date text ``yyyyMMdd`` back to a timestamp without zone; malformed gives null."""
    return F.try_to_timestamp(_col(c), F.lit("yyyyMMdd")).cast("timestamp_ntz")
