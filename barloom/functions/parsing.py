"""Permissive parsing of CSV text. Malformed values become null instead of raising errors."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    when,
)

from barloom.functions.numbers import finite_or_null

WHITESPACE = " \t\r\n\f\v"

# Matches a field and its trailing comma. Possessive quantifiers avoid backtracking on long fields.
FIELD_PATTERN = r'(\s*+"[^"]*+(?:""[^"]*+)*+"\s*+|[^,]*+),'
NUMBER_PATTERN = r"^[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?!\d)"
US_DATE_PATTERN = r"^\d\d/\d\d/(?!0000)\d{4}(?!\d)"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def split_fields(line: Column) -> Column:
    """Split a line into raw fields. Commas inside double quotes are not delimiters."""
    quote_aware_fields = regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN))
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Unquote and unescape a raw field, trimming whitespace inside and outside the quotes."""
    text = strip(field)
    unescaped = replace(
        regexp_replace(text, r'(?s)^"(.*)"\z', "$1"), lit('""'), lit('"')
    )
    return when(text.startswith('"'), strip(unescaped)).otherwise(text)


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or exponent notation. A plain cast would accept ``37d``."""
    return when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_date(text: Column) -> Column:
    """Parse a leading ISO (``2024-03-08``) or US (``03/08/2024``) date.

    Any trailing time or offset is ignored: time zone conversion would move bars to the wrong day.
    """
    prefix = substring(text, 1, 10)
    us_as_iso = regexp_replace(prefix, r"(..)/(..)/(....)", "$3-$1-$2")
    iso = when(text.rlike(ISO_DATE_PATTERN), prefix).when(
        text.rlike(US_DATE_PATTERN), us_as_iso
    )
    return iso.try_cast("date")
