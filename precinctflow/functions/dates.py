"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts seen in the raw records: month/day/year (padding optional) and ISO.
US_DATE = "M/d/yyyy"
ISO_DATE = "yyyy-MM-dd"


def parse_date_any(c: Column | str, formats: list[str], what: str) -> Column:
    """Parse text with the first matching layout; a non-NULL value that fits none fails the job.

    NULL stays NULL.  The failure is raised inside the task, so a bad record
    stops the write instead of silently becoming NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    parsed = F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])
    return F.when(c.isNull(), F.lit(None).cast("date")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparsable {what}: "), c)).cast("date"),
    ).otherwise(parsed)


def parse_date_lenient(
    c: Column | str, formats: list[str], years: tuple[int, int] | None = None
) -> Column:
    """Parse text with the first matching layout; unreadable text or a year outside `years` gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    parsed = F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])
    if years is None:
        return parsed
    low, high = years
    return F.when(F.year(parsed).between(low, high), parsed)


def weekday_monday0(c: Column | str) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(c)


def day_name(c: Column | str) -> Column:
    """Full English day name, such as 'Monday'."""
    return F.date_format(c, "EEEE")


def hour_of_day(c: Column | str) -> Column:
    """Hour 0-23 of an H:mm:ss time text; NULL when the text is not such a time."""
    return F.hour(F.try_to_timestamp(c, F.lit("H:mm:ss")))
