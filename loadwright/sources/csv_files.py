"""Strict, parallel reader for CSV files that each have their own header.

Spark's CSV source applies one header to all files and silently repairs malformed records. This
module validates each file and accepts or rejects it as a whole.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    expr,
    get,
    lit,
    posexplode_outer,
    raise_error,
    size,
    when,
)
from pyspark.sql.types import StructType

from loadwright.files import FileSystemClient
from loadwright.functions.csv_fields import (
    NULL_TOKENS,
    TYPE_NAMES,
    is_valid_header,
    parse_fields,
    parse_header,
    is_record,
    is_well_quoted,
    infer_type_rank,
)
from loadwright.functions.scalars import first_matching_label, label
from loadwright.sources.csv_records import read_records
from loadwright.workspace import create_local_df

SPARK_TYPES = {
    "empty": "string",
    "integer": "bigint",
    "float": "double",
    "text": "string",
}

# Same limit as Spark's built-in reader. Bounds the rows collected to the driver per inspected file.
MAX_COLUMNS = 20_480


class CsvLoadError(Exception):
    """Raised when a CSV file cannot be loaded."""


def flag_path(path: str) -> str:
    """Return the path of the sidecar file where a producer can write a malformed file's error code.

    This covers errors that can't be detected from the file alone: a line with an unclosed quote and
    a later line that closes it parse as one valid record.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/_{name}.problem"


@dataclass(frozen=True)
class CsvFileInfo:
    """Validation result and inferred schema for one file.

    ``problem`` is None for a valid file, otherwise 'absent', 'no_header', 'not_utf8', 'bad_header',
    'bad_quoting' or 'too_many_fields'. ``types`` maps each column to the narrowest type in
    ``TYPE_NAMES`` that fits all its values.
    """

    number: int
    path: str
    names: Sequence[str] = ()
    record_count: int = 0
    problem: str | None = None
    types: Mapping[str, str] = field(default_factory=dict)

    def require_sound(self) -> None:
        if self.problem:
            raise CsvLoadError(f"{self.path}: {self.problem}")


class CsvBatch:
    """A batch of CSV files that are read and validated together.

    Each path is a file, or a folder of part files with the same header. ``records`` has the columns
    ``file_no`` (the index of the record's path in ``paths``) and ``fields`` (its values as strings).
    If ``null_words`` is empty, only unquoted empty fields are null, so every string is preserved.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        null_words: Sequence[str] = NULL_TOKENS,
    ):
        self.inspected = []
        parts_by_file = {}
        reported_errors = {}
        for file_no, path in enumerate(paths):
            fs = FileSystemClient(spark, path)
            try:
                parts_by_file[file_no] = [part for part in fs.parts(path) if part.size]
                self.inspected.append(CsvFileInfo(file_no, path, problem="no_header"))
            except FileNotFoundError:
                self.inspected.append(CsvFileInfo(file_no, path, problem="absent"))
            if fs.exists(flag_path(path)):
                reported_errors[file_no] = fs.read_text(flag_path(path))
        if not any(parts_by_file.values()):
            self.records = create_local_df(
                spark, [], "file_no int, fields array<string>"
            )
            return

        text = col("text")
        records_df = read_records(spark, parts_by_file).filter(
            col("is_header") | is_record(text)
        )
        parsed_df = records_df.withColumn(
            "fields", when(~col("is_header"), parse_fields(text, null_words))
        )
        self.records = parsed_df.filter("NOT is_header").select("file_no", "fields")
        for info in _inspect_files(parsed_df, paths):
            self.inspected[info.number] = replace(
                info, problem=info.problem or reported_errors.get(info.number)
            )

    def read(
        self, info: CsvFileInfo, types: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read a valid file with normalized column names. Columns not in ``types`` are strings."""
        type_names = ((types or {}).get(name, "text") for name in info.names)
        columns = (
            f"CAST(get(fields, {i}) AS {SPARK_TYPES[type_name]})"
            for i, type_name in enumerate(type_names)
        )
        # Column names are untrusted input, so keep them out of the SQL expressions.
        return self._records_of(info).selectExpr(*columns).toDF(*info.names)

    def read_declared(self, info: CsvFileInfo, schema: StructType | str) -> DataFrame:
        """Read a valid file with exactly the declared columns. A nonconforming record fails the job."""
        records_df = self._records_of(info)
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        names = [name.strip().lower() for name in schema.names]
        if sorted(info.names) != sorted(names):
            raise CsvLoadError(
                f"{info.path}: has the columns {info.names}, not {schema.names}"
            )
        columns = []
        for name, schema_field in zip(names, schema):
            index = info.names.index(name)
            data_type = schema_field.dataType.simpleString()
            text = get("fields", index)
            value = text.try_cast(data_type)
            is_invalid = (size("fields") <= index) | text.isNotNull() & value.isNull()
            error_message = label(
                f"{info.path}: no {data_type} for {name} in ",
                array_join("fields", ",", ""),
            )
            columns.append(
                when(is_invalid, raise_error(error_message)).otherwise(value)
            )
        return records_df.select(*columns).toDF(*schema.names)

    def _records_of(self, info: CsvFileInfo) -> DataFrame:
        info.require_sound()
        return self.records.filter(f"file_no = {info.number}")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_words: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read one CSV file with normalized column names and declared or inferred types.

    Raises ``CsvLoadError`` if the file is missing or malformed.
    """
    batch = CsvBatch(spark, [path], null_words)
    (info,) = batch.inspected
    info.require_sound()
    if schema is not None:
        return batch.read_declared(info, schema)
    return batch.read(info, info.types)


def profile_fields(records_df: DataFrame, file_key: str) -> DataFrame:
    """Return the field count, non-null count and inferred type per file and field index (``place``)."""
    type_names = array(*map(lit, TYPE_NAMES))
    return (
        records_df.select(file_key, posexplode_outer("fields").alias("place", "field"))
        .groupBy(file_key, "place")
        .agg(
            count("*").alias("field_count"),
            count("field").alias("value_count"),
            type_names[F.max(infer_type_rank(col("field")))].alias("inferred_type"),
        )
    )


def _inspect_files(parsed_df: DataFrame, paths: Sequence[str]) -> Iterator[CsvFileInfo]:
    """Validate and profile the non-empty files in one pass, collecting one row per file and column."""
    text = col("text")
    is_header = col("is_header")
    error_conditions = {
        "not_utf8": ~col("is_utf8"),
        "bad_header": is_header & ~is_valid_header(col("header")),
        "bad_quoting": ~is_well_quoted(text),
    }
    flagged_df = parsed_df.withColumn(
        "header", when(is_header, parse_header(text))
    ).select(
        "file_no",
        "is_header",
        "header",
        first_matching_label(error_conditions).alias("flaw"),
        "fields",
    )
    column_stats_df = (
        flagged_df.selectExpr(
            "* EXCEPT (fields)", "posexplode_outer(fields) AS (place, field)"
        )
        .groupBy("file_no", expr(f"least(coalesce(place, 0), {MAX_COLUMNS}) AS place"))
        .agg(
            expr("collect_set(header) AS headers"),
            expr("min(flaw) AS flaw"),
            expr("count_if(NOT is_header) AS records"),
            F.max(infer_type_rank(col("field"))).alias("rank"),
        )
    )
    for file_no, file_rows in groupby(
        sorted(column_stats_df.collect()), lambda row: row.file_no
    ):
        column_stats = list(file_rows)
        first = column_stats[0]
        names, problem = first.headers[0] if first.headers else (), first.flaw
        if not problem and (len(first.headers) > 1 or len(names) > MAX_COLUMNS):
            problem = "bad_header"
        elif not problem and len(column_stats) > len(names):
            problem = "too_many_fields"
        inferred_types = {
            name: TYPE_NAMES[stats.rank] for name, stats in zip(names, column_stats)
        }
        types = dict.fromkeys(names, "empty") | inferred_types
        yield CsvFileInfo(file_no, paths[file_no], names, first.records, problem, types)
