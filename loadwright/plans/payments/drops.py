"""Recorded payments files: one row per file in ``drops`` and one per raw line in ``lines``.

Every line is assessed on its own, against its file's header, so a long file spreads over all
tasks. The files are few, and the planner broadcasts them while they are below its threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, size

from loadwright.functions.csv_fields import (
    is_valid_header,
    field_count,
    parse_fields,
    parse_header,
    is_record,
    is_well_quoted,
)
from loadwright.functions.scalars import first_matching_label
from loadwright.operators.numbering import add_row_numbers
from loadwright.plans.payments.fields import (
    FILE_NAME,
    text_in_record,
    build_field_cast_exprs,
)

ARRIVAL_ORDER = ("arrived_at", "drop_id", "line_id")


class RecordedDrops:
    """The files that came under the expected name, and their records.

    A file is *sound* if its header is usable and none of its records is broken.
    """

    def __init__(self, drops: DataFrame, lines: DataFrame, file_name: str = FILE_NAME):
        self.files = (
            drops.filter(col("file_name") == file_name)
            .select("drop_id", "arrived_at", parse_header(col("header")).alias("names"))
            .withColumn("is_usable", is_valid_header(col("names")))
        )
        self._records = lines.filter(is_record(col("line")))

    def records(self, numbered: bool = False) -> DataFrame:
        """Each record with its file's columns, its ``fields`` and its ``flaw``, null if it has none.

        If ``numbered``, ``record_no`` counts each file's records from 1.
        """
        records = self._records
        if numbered:
            records = add_row_numbers(
                records, ["line_id"], "record_no", within=["drop_id"]
            )
        flaws = {
            "bad_header": ~col("is_usable"),
            "bad_quoting": ~is_well_quoted(col("line")),
            "too_many_fields": field_count(col("line")) > size("names"),
        }
        return _parse_records(records, self.files).withColumn(
            "flaw", first_matching_label(flaws)
        )

    def sound_files(self) -> DataFrame:
        broken = self.records().filter("flaw IS NOT NULL").select("drop_id").distinct()
        return self.files.filter("is_usable").join(broken, "drop_id", "left_anti")

    def sound_records(self) -> DataFrame:
        return _parse_records(self._records, self.sound_files())

    def payments(self) -> DataFrame:
        """The payment in each record of the sound files, with its place in ``ARRIVAL_ORDER``."""
        return self.sound_records().selectExpr(
            *ARRIVAL_ORDER, *build_field_cast_exprs(text_in_record)
        )

    def summarize(self, **aggregates: Column) -> DataFrame:
        """Each file with ``is_sound``, ``record_count`` and aggregates of its payments, in one scan."""
        per_file = (
            self.records()
            .selectExpr(
                "drop_id", "arrived_at", "flaw", *build_field_cast_exprs(text_in_record)
            )
            .groupBy("drop_id")
            .agg(
                count("*").alias("records"),
                count("flaw").alias("flaws"),
                *(aggregate.alias(name) for name, aggregate in aggregates.items()),
            )
        )
        return self.files.join(per_file, "drop_id", "left").selectExpr(
            "drop_id",
            "arrived_at",
            "is_usable AND coalesce(flaws, 0) = 0 AS is_sound",
            "coalesce(records, 0) AS record_count",
            *aggregates,
        )


def _parse_records(records: DataFrame, files: DataFrame) -> DataFrame:
    return records.join(files, "drop_id").withColumn(
        "fields", parse_fields(col("line"))
    )
