"""CSV options for lossless write/read round trips."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

# Multiline CSV files are not splittable (one task reads each), so cap the size of each part file.
_RECORDS_PER_PART = 200_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a UTF-8 CSV writer with a header. Null is an empty field and an empty string is ``""``.

    In a single-column file both are written as ``""``, because a blank line is not a record.
    """
    quote_all = len(df.columns) == 1
    return df.write.format("csv").options(
        **_CSV_OPTIONS, quoteAll=quote_all, maxRecordsPerFile=_RECORDS_PER_PART
    )


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return Spark's built-in reader configured for ``csv_writer`` output, to see it as other tools do."""
    return spark.read.format("csv").options(**_CSV_OPTIONS, multiLine=True)
