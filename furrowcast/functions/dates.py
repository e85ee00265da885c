"""Strict date parsing and calendar features. Unparseable strings return null."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, dayofyear, month, regexp_replace, when

_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d"
_US_DATE = r"^(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date."""
    return when(text.rlike(_ISO_DATE + r"\z"), text.try_cast("date"))


def parse_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd or M/d/yyyy date."""
    us_date = regexp_replace(text, _US_DATE, "$3-$1-$2").try_cast("date")
    return coalesce(parse_iso_date(text), when(text.rlike(_US_DATE), us_date))


def parse_local_time(text: Column) -> Column:
    """Parse a valid yyyy-MM-ddTHH:mm local time as a timestamp without time zone."""
    return when(text.rlike(_ISO_DATE + r"T\d\d:\d\d\z"), text.try_cast("timestamp_ntz"))


def format_iso_date(date: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return date.cast("string")


def calendar_features(date_col: str = "date") -> dict[str, Column]:
    """Return day-of-year and month features, both 1-based."""
    return {"day_of_year": dayofyear(date_col), "month": month(date_col)}
