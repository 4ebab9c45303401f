"""Parse sale dates from strings. Only ``yyyy-MM-dd`` is considered canonical."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YYYY_MM_DD = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Other formats that shops are known to use: 2024-1-5 and 5.1.2024, optionally with a time.
_YEAR_FIRST = r"(\d{4})-(\d\d?)-(\d\d?)"
_DAY_FIRST = r"(\d\d?)\.(\d\d?)\.(\d{4})"
_TIME_OF_DAY = r"[ T]\d\d?:\d\d[:.\d]*"


def parse_date_strict(text: Column) -> Column:
    """Parse ``text`` as a date in exactly ``yyyy-MM-dd`` format, returning null if invalid.

    Never raises, regardless of the session's ANSI mode and date parser policy.
    """
    return F.when(text.rlike(_YYYY_MM_DD), text.try_cast("date"))


def parse_date_lenient(text: Column) -> Column:
    """Parse ``text`` as a date in any known format, padded or not, returning null if invalid."""

    def to_iso_order(date_pattern: str, replacement: str) -> Column:
        full_pattern = rf"\A\s*{date_pattern}({_TIME_OF_DAY})?\s*\z"
        return F.when(
            text.rlike(full_pattern), F.regexp_replace(text, full_pattern, replacement)
        )

    iso_text = F.coalesce(
        to_iso_order(_YEAR_FIRST, "$1-$2-$3"), to_iso_order(_DAY_FIRST, "$3-$2-$1")
    )
    return F.when(~iso_text.startswith("0000"), iso_text.try_cast("date"))


def to_month_index(date: Column) -> Column:
    """Return a sequential month index, so that December and the next January differ by one."""
    return F.year(date) * 12 + F.month(date)
