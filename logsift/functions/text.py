"""Text helpers over columns: body decoding and null-safe regex capture."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(raw: Column) -> Column:
    """Bytes to text as UTF-8; each ill-formed byte becomes U+FFFD.

    Valid UTF-8 round-trips unchanged and NULL stays NULL.  String input is
    accepted too (it is only repaired), so one pipeline serves binary bodies
    and bodies already parsed from JSON.
    """
    return F.make_valid_utf8(raw.cast("string"))


def capture(text: Column, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the leftmost match of ``pattern``, or NULL.

    ``regexp_extract`` yields '' both for no match and for an absent optional
    group; this turns both into NULL.  Use only for groups that can never
    match the empty string.
    """
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def contains_any(text: Column, needles) -> Column:
    """True when ``text`` contains at least one of the literal ``needles``."""
    cond = None
    for needle in needles:
        c = text.contains(needle)
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)
