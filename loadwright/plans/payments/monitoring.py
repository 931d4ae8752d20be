"""Monitor the payments feed for schema drift, duplicate files and missed deliveries.

Records are aggregated to one row per file first. Unpartitioned windows run only over those rows,
or over one row per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, lead, struct

from loadwright.functions.dates import is_business_day
from loadwright.functions.fingerprints import digest, multiset_fingerprint
from loadwright.functions.scalars import total
from loadwright.plans.payments.drops import RecordedDrops
from loadwright.sources.csv_files import profile_fields
from loadwright.workspace import materialize


def detect_schema_drift(drops: RecordedDrops) -> DataFrame:
    """Return the inferred schema of each valid, non-empty file and its drift from the previous one."""
    profile = materialize(profile_fields(drops.sound_records(), "drop_id"))
    # Every record has a first field, so the count at position 0 is the record count.
    record_counts = profile.filter("place = 0").selectExpr(
        "drop_id", "field_count AS record_count"
    )
    files = drops.files.join(record_counts, "drop_id").withColumn(
        "next_drop_id", lead("drop_id").over(Window.orderBy("arrived_at", "drop_id"))
    )
    columns = materialize(
        files.selectExpr("*", "posexplode(names) AS (place, column_name)")
        .join(profile, ["drop_id", "place"], "left")
        .selectExpr(
            "drop_id",
            "column_name",
            "place + 1 AS column_pos",
            "record_count - coalesce(value_count, 0) AS null_count",
            "coalesce(inferred_type, 'empty') AS inferred_type",
            "next_drop_id",
        )
    )
    previous_columns = columns.filter("next_drop_id IS NOT NULL").selectExpr(
        "next_drop_id AS drop_id", "column_name", "inferred_type AS earlier_type"
    )
    return columns.join(
        previous_columns, ["drop_id", "column_name"], "full"
    ).selectExpr(
        "* EXCEPT (next_drop_id, earlier_type)",
        """CASE WHEN earlier_type IS NULL THEN 'added' WHEN inferred_type IS NULL THEN 'removed'
                WHEN inferred_type = earlier_type THEN 'same' ELSE 'retyped' END AS drift""",
    )


def find_duplicate_drops(drops: RecordedDrops) -> DataFrame:
    """For each file, count records seen in earlier files and find the first file with the same content."""
    arrival_key = struct("arrived_at", "drop_id")
    first_arrival_by_line = F.min(arrival_key).over(Window.partitionBy("line"))
    first_arrival_by_content = F.min(arrival_key).over(Window.partitionBy("content"))
    return (
        drops.records()
        .groupBy("line", "arrived_at", "drop_id")
        .agg(count("*").alias("copies"))
        .withColumn("is_repeat", arrival_key > first_arrival_by_line)
        .withColumn("digest", digest("line"))
        .groupBy("arrived_at", "drop_id")
        .agg(
            F.sum("copies").alias("record_count"),
            expr("sum(if(is_repeat, copies, 0)) AS seen_before"),
            multiset_fingerprint(col("digest"), col("copies")).alias("content"),
        )
        .withColumn("first_drop_id", first_arrival_by_content["drop_id"])
        .drop("arrived_at", "content")
    )


def build_arrival_calendar(drops: RecordedDrops) -> DataFrame:
    """Return daily file, record and late-payment counts and table age, from the first arrival to the last.

    A payment is late if it predates the day its file covers, which is the day before arrival.
    """
    file_stats = materialize(
        drops.summarize(
            late=expr("count_if(date(paid_at) < date(arrived_at) - 1)")
        ).withColumn("calendar_day", col("arrived_at").cast("date"))
    )
    date_spine = file_stats.selectExpr(
        "explode(sequence(min(calendar_day), max(calendar_day))) AS calendar_day"
    )
    load_date = expr("if(is_business_day AND record_count > 0, calendar_day, NULL)")
    last_load_date = F.max(load_date).over(Window.orderBy("calendar_day"))
    return (
        date_spine.join(file_stats, "calendar_day", "left")
        .groupBy(
            "calendar_day", is_business_day("calendar_day").alias("is_business_day")
        )
        .agg(
            count("drop_id").alias("drop_count"),
            count_if("is_sound").alias("sound_count"),
            total(expr("if(is_sound, record_count, 0)")).alias("record_count"),
            total(expr("if(is_sound, late, 0)")).alias("late_count"),
        )
        .withColumn("table_age_days", datediff("calendar_day", last_load_date))
    )
