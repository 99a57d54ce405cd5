"""Column expressions for the site's dirty text: white space, card facts and the
text-to-number cleaning of rooms, area, price and dates.

All are native Spark expressions (no Python UDF), so they run inside whole-stage
codegen on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: the Unicode White_Space
# property (tab to carriage return, space, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000) plus the ASCII separators U+001C-U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Unit and suffix characters removed by the cleaning, as character sets (not suffixes).
ROOM_TRAIL_CHARS = " szoba"  # '3 szoba'
AREA_TRAIL_CHARS = " m²"  # '64 m²'
PRICE_RANGE_CHARS = " MFt"  # '45 - 80 M Ft', stripped at both ends of the upper bound
PRICE_TRAIL_CHARS = "Ft"  # '54 900 000 Ft'
RANGE_SEPARATOR = " - "
MILLION = 1_000_000

DATE_TEXT_RE = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_INT_TEXT_RE = r"\A *[+-]?[0-9]+ *\z"  # unlike $, \z does not match before a final newline


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (spaces, tabs, newlines, U+00A0).

    A character-set trim, not a regular expression: it stays in generated code and
    costs a scan of the string ends only."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def card_tokens(card_text) -> Column:
    """Facts text 'ID | rooms | area' as an array of stripped tokens (null for null text)."""
    return F.transform(F.split(col_of(card_text), r"\|", -1), strip_ws)


def token_count(card_text) -> Column:
    """Number of '|'-separated tokens; null when the text is null."""
    c = col_of(card_text)
    return F.when(c.isNotNull(), F.size(F.split(c, r"\|", -1)))


def table_of(district) -> Column:
    """District table name 'ker_<n>_listings' for a district number."""
    return F.concat(F.lit("ker_"), col_of(district).cast("string"), F.lit("_listings"))


def district_of_table(source_table) -> Column:
    """District number N of a table name 'ker_<N>_listings' (null if it is not one)."""
    return F.regexp_extract(col_of(source_table), r"^ker_([0-9]+)_listings$", 1).try_cast("int")


def _range_upper(c: Column) -> Column:
    """A value containing '-' becomes its text after the first ' - ' ('' if none)."""
    after = F.regexp_extract(c, r"(?s)^.*? - (.*)$", 1)
    return F.when(c.contains("-"), after).otherwise(c)


def _parse_int(text: Column, dtype: str) -> Column:
    """Optionally signed ASCII digits (spaces allowed around them), else null; overflow is null."""
    return F.when(text.rlike(_INT_TEXT_RE), F.trim(text).try_cast(dtype))


def clean_rooms(c) -> Column:
    """'3 szoba' -> 3, '2 - 4 szoba' -> 4 (upper bound); bad text -> null."""
    t = F.rtrim(_range_upper(col_of(c)), F.lit(ROOM_TRAIL_CHARS))
    return _parse_int(t, "int")


def clean_area(c) -> Column:
    """'64 m²' -> 64, '35 - 90 m²' -> 90 (upper bound); '64 m2', '64.5 m²' -> null."""
    t = F.rtrim(_range_upper(col_of(c)), F.lit(AREA_TRAIL_CHARS))
    return _parse_int(t, "int")


def clean_price(c) -> Column:
    """Forints: '54 900 000 Ft' as written, '45 - 80 M Ft' -> 80,000,000 (upper bound x 1e6)."""
    c = col_of(c)
    upper = F.btrim(_range_upper(c), F.lit(PRICE_RANGE_CHARS))
    ranged = F.try_multiply(_parse_int(upper, "bigint"), F.lit(MILLION).cast("bigint"))
    plain = _parse_int(F.replace(F.rtrim(c, F.lit(PRICE_TRAIL_CHARS)), F.lit(" "), F.lit("")), "bigint")
    return F.when(c.contains("-"), ranged).otherwise(plain)


def clean_date(c) -> Column:
    """ISO 'yyyy-M-d' text with optional zero padding -> date; anything else -> null."""
    c = col_of(c)
    return F.when(c.rlike(DATE_TEXT_RE), F.try_to_date(c, "yyyy-M-d"))


def iso_date_text(run_date: str) -> Column:
    """The run date as the 'yyyy-MM-dd' text stored in bronze."""
    return F.date_format(F.lit(run_date).cast("date"), "yyyy-MM-dd")
