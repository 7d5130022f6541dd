"""Column expressions for normalizing names and parsing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Well-formed multibyte UTF-8 sequences (Unicode standard, table 3-7).
_UTF8_MULTIBYTE_PATTERN = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
)


def trim_whitespace(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends; SQL ``trim`` only strips plain spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def is_missing(col_name: str) -> Column:
    """Check whether a string column is null or empty. Whitespace-only values are not missing."""
    return F.col(col_name).isNull() | (F.col(col_name) == "")


def canonical_name(name: Column | str) -> Column:
    """Normalize a name to match the dimension tables: trim it and return null if empty."""
    return null_if_empty(trim_whitespace(name))


def driver_slug(name: Column | str) -> Column:
    """Build a ``driver_id`` by lowercasing and replacing spaces with ``_``; no other cleanup."""
    return F.replace(F.lower(name), F.lit(" "), F.lit("_"))


def name_key(name: Column | str) -> Column:
    """Build a name matching key: lowercase with all whitespace removed, or null if empty."""
    return null_if_empty(F.regexp_replace(F.lower(name), r"\p{IsWhite_Space}+", ""))


def serial_id(prefix: str, number: Column | str) -> Column:
    """Format a zero-padded id such as ``team_0007``. Numbers over four digits are not truncated."""
    return F.format_string("%s_%04d", F.lit(prefix), number)


def to_number(text: Column) -> Column:
    """Parse a decimal number. Unlike a cast, return null for ``NaN``, ``Infinity`` and ``5d``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes but keeping existing replacement characters."""
    latin1_text = F.decode(content, "ISO-8859-1")
    sanitized = F.regexp_replace(
        latin1_text, rf"({_UTF8_MULTIBYTE_PATTERN})|[\x80-\xFF]", "$1"
    )
    raw_text = content.cast("string")
    return F.when(F.is_valid_utf8(raw_text), raw_text).otherwise(
        F.encode(sanitized, "ISO-8859-1").cast("string")
    )
