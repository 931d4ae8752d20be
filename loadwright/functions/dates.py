"""Weekday routing and timestamped file names, based on timezone-naive wall-clock timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    replace,
    substring_index,
    translate,
    weekday,
    when,
)

TABLE = "table"
ARCHIVE = "archive"


def is_business_day(timestamp: Column | str) -> Column:
    """Return true for Monday to Friday. Holidays are not considered."""
    return weekday(timestamp) < 5


def route(timestamp: Column | str) -> Column:
    """Return the destination for data arriving at ``timestamp``: the table on business days, else the archive."""
    return when(is_business_day(timestamp), TABLE).otherwise(ARCHIVE)


def archive_name(file_name: Column, timestamp: Column) -> Column:
    """Convert ``name.csv`` to ``name_yyyyMMdd_HHmmss.csv``."""
    # date_format would convert through the session time zone and shift times that fall in a DST gap.
    suffix = translate(substring_index(timestamp.cast("string"), ".", 1), " -:", "_")
    return concat(replace(file_name, lit(".csv")), lit("_"), suffix, lit(".csv"))
