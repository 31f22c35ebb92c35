"""Parsing of the text-typed spreadsheet columns: slash dates, month spellings, whole numbers and SI/NO flags.

All parsers return NULL for anything they do not accept; callers compare with the input to flag failures.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SLASH_DATE = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"


def slash_date(c: Column) -> Column:
    """A real calendar date written year/month/day with slashes (month and day one or two digits), else NULL."""
    return F.when(c.rlike(_SLASH_DATE), F.try_to_date(c, "yyyy/M/d"))


def month_key(c: Column, spellings: tuple = ("yyyy-MM", "MM/yyyy", "yyyy/MM/dd")) -> Column:
    """Normalise a month written in one of ``spellings`` to text yyyy-MM; NULL when none matches."""
    patterns = {
        "yyyy-MM": (r"^([0-9]{4})-([0-9]{2})$", 1, 2),
        "MM/yyyy": (r"^([0-9]{2})/([0-9]{4})$", 2, 1),
        "yyyy/MM/dd": (r"^([0-9]{4})/([0-9]{2})/([0-9]{2})$", 1, 2),
    }
    out = F.lit(None).cast("string")
    for name in reversed(spellings):
        rx, yi, mi = patterns[name]
        y = F.regexp_extract(c, rx, yi)
        m = F.regexp_extract(c, rx, mi)
        ok = c.rlike(rx) & (m.try_cast("int") >= 1) & (m.try_cast("int") <= 12)
        if name == "yyyy/MM/dd":
            ok = ok & F.try_to_date(c, "yyyy/MM/dd").isNotNull()
        out = F.when(ok, F.concat(y, F.lit("-"), m)).otherwise(out)
    return out


def valid_period(c: Column) -> Column:
    """True when text is a real yyyy-MM month."""
    return c.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")


def period_start(c: Column) -> Column:
    """First day of a yyyy-MM period, NULL when it is not a valid month."""
    return F.when(valid_period(c), F.to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd"))


def whole_number(c: Column) -> Column:
    """An integer written as digits, optionally followed by '.0'; anything else, or one too large for int, is NULL."""
    return F.when(c.rlike(r"^-?[0-9]+(\.0)?$"), F.regexp_replace(c, r"\.0$", "").try_cast("int"))


def si_no(c: Column) -> Column:
    """'SI' is true, 'NO' false, anything else NULL."""
    return F.when(c == "SI", F.lit(True)).when(c == "NO", F.lit(False)).otherwise(F.lit(None).cast("boolean"))
