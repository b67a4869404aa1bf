"""Parsing of text fields found in raw exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The marker the CSV exports write for a missing value.
MISSING = "NA"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c) -> Column:
    """Null when the whole value is exactly the missing-value marker."""
    c = _col(c)
    return F.when(c == F.lit(MISSING), F.lit(None)).otherwise(c)


def parse_money(c, decimal_type: str = "decimal(12,2)") -> Column:
    """Price text such as ``$1,250.00`` as a decimal; null when missing or unparsable."""
    return F.regexp_replace(_col(c), r"[$,]", "").try_cast(decimal_type)


def parse_money_double(c) -> Column:
    """Price text without ``$`` and commas as a double; null when unparsable."""
    return F.regexp_replace(_col(c), r"[$,]", "").try_cast("double")


def parse_percent(c) -> Column:
    """The number before ``%`` in text such as ``95%``; null for ``N/A`` or other text."""
    c = _col(c)
    return F.when(c.rlike(r"^\s*[0-9]+(\.[0-9]+)?%\s*$"), F.regexp_extract(c, r"([0-9]+(\.[0-9]+)?)", 1).cast("double"))


def parse_iso_date(c) -> Column:
    """A date when the text is a valid ``yyyy-MM-dd`` date, else null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def parse_number(c) -> Column:
    """A double when the text is a decimal number (optionally signed, with an
    exponent); null when empty or anything else, ``NaN`` and ``Infinity`` included."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double"))


def parse_digits_int(c) -> Column:
    """An int when the text is all digits, else null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))


def parse_whole_number(c) -> Column:
    """An int when the text is an integer (optionally signed), else null."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int"))


def user_id_of(c) -> Column:
    """A listener id text as a long; the empty text of logged-out rows is null."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("bigint")).otherwise(c.try_cast("bigint"))


def is_user_id_text(c) -> Column:
    """True when the text is empty or decimal digits, the only valid listener ids."""
    c = _col(c)
    return (c == F.lit("")) | c.rlike(r"^[0-9]+$")


def fold_city(c) -> Column:
    """City name as the reports compare it: trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))
