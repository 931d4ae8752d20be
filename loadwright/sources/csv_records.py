"""Split CSV files of any size into records, including multiline records.

Spark reads a multiline CSV file in a single task, regardless of its size. This module reads every
file as text lines instead, which is splittable. A line feed ends a record only after an even number
of quotes, so a running quote count identifies the few multiline records. Only those are shuffled
for reassembly.
"""

from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, broadcast, expr

from loadwright.files import FileEntry, literal_pattern
from loadwright.functions.csv_fields import is_well_quoted
from loadwright.workspace import create_local_df, materialize_sized

_STRIP_TRAILING_CR = r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
_BLOCK_SCHEMA = (
    "part_no int, block bigint, shift bigint, header_line bigint, is_torn boolean"
)
# Each counter increments only on lines that take its branch, which avoids a window over all lines.
# The modulo strips the partition ID, stored in bits 33 and up.
_TOGGLES_BEFORE = f"if(toggle = 1, monotonically_increasing_id(), line_no - monotonically_increasing_id()) % {2**33}"


def read_records(
    spark: SparkSession, parts_by_file: Mapping[int, list[FileEntry]]
) -> DataFrame:
    """Return one row per record, with ``file_no``, ``is_header``, ``is_utf8`` and ``text`` columns.

    Records may end in LF or CRLF. Blank lines are included. The lines are materialized once, so
    overwriting the source files doesn't affect the result, and a ``file_no`` filter reads only that file.
    """
    lines_df = _materialize_lines(spark, parts_by_file)
    block_stats = _collect_block_stats(lines_df)
    # Safe to broadcast: there is one block per input split, and Spark already listed those to plan the scan.
    annotated_df = lines_df.join(
        broadcast(_compute_block_offsets(spark, block_stats)), ["part_no", "block"]
    ).selectExpr(
        "*", "line_no <=> header_line AS is_header", "before + shift AS quotes"
    )
    columns = [
        "file_no",
        "is_header",
        "is_valid_utf8(text) AS is_utf8",
        f"{_STRIP_TRAILING_CR} AS text",
    ]
    if not any(block.toggles for block in block_stats):
        return annotated_df.selectExpr(*columns)

    is_fragment = expr("(quotes | toggle) & 1 = 1 AND NOT is_torn")
    reassembled_df = (
        annotated_df.filter(is_fragment)
        .groupBy("file_no", "part_no", expr("quotes DIV 2"))
        .agg(
            expr("bool_or(is_header) AS is_header"),
            expr(
                r"array_join(sort_array(collect_list(struct(block, line_no, text))).text, '\n') AS text"
            ),
        )
    )
    multiline_df = materialize_sized(
        reassembled_df.selectExpr(*columns), partition_by=["file_no"]
    )
    return (
        annotated_df.filter(~is_fragment).selectExpr(*columns).unionByName(multiline_df)
    )


def _materialize_lines(
    spark: SparkSession, parts_by_file: Mapping[int, list[FileEntry]]
) -> DataFrame:
    """Read and materialize the lines of all part files, with their quote state.

    ``toggle`` is 1 if the line has an odd number of quotes, so it opens or closes a quoted field.
    ``before`` counts the preceding toggles in the same task.
    """
    part_files = [
        (part, file_no)
        for file_no, entries in parts_by_file.items()
        for part in entries
    ]
    part_lookup_df = create_local_df(
        spark,
        [
            (part.uri, part_no, file_no)
            for part_no, (part, file_no) in enumerate(part_files)
        ],
        "uri string, part_no int, file_no int",
    )
    lines_df = (
        spark.read.text(
            list({literal_pattern(part.path) for part, _ in part_files}), lineSep="\n"
        )
        .selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS line_no",
            """(octet_length(value) - octet_length(replace(value, '"'))) & 1 AS toggle""",
            "value AS text",
        )
        .withColumn("before", expr(_TOGGLES_BEFORE))
    )
    return materialize_sized(
        lines_df.join(broadcast(part_lookup_df), "uri").drop("uri"),
        partition_by=["file_no"],
    )


def _collect_block_stats(lines_df: DataFrame) -> list[Row]:
    """Collect each input split's toggle count and bad-quoting flags (even and odd offset), in order."""
    block_stats_df = lines_df.groupBy("part_no", "block").agg(
        F.min("line_no").alias("first_line"),
        F.min("before").alias("first_before"),
        F.sum("toggle").alias("toggles"),
        array(
            *(bool_or(_has_bad_quoting(f"before + {offset}")) for offset in (0, 1))
        ).alias("torn_by_shift"),
    )
    return sorted(block_stats_df.collect())


def _compute_block_offsets(spark: SparkSession, block_stats: list[Row]) -> DataFrame:
    """Compute each input split's offset (``shift``) from per-task to per-part-file toggle counts.

    ``is_torn`` marks a part file with an improperly closed quote. It is malformed anyway, so its lines
    are not reassembled, which stops a stray quote from merging the rest of the file into one record.
    """
    offset_rows = []
    for _, part_blocks in groupby(block_stats, lambda block: block.part_no):
        toggle_count, is_malformed, part_rows = 0, False, []
        for block in part_blocks:
            offset = toggle_count - block.first_before
            part_rows.append(
                (
                    block.part_no,
                    block.block,
                    offset,
                    None if part_rows else block.first_line,
                )
            )
            toggle_count, is_malformed = (
                toggle_count + block.toggles,
                is_malformed or block.torn_by_shift[offset % 2],
            )
        offset_rows += [
            (*row, is_malformed or toggle_count % 2 == 1) for row in part_rows
        ]
    return create_local_df(spark, offset_rows, _BLOCK_SCHEMA)


def _has_bad_quoting(count_expr: str) -> Column:
    """Check whether a line is a record fragment with invalid quoting, given the preceding toggle count."""
    balanced_line = expr(
        f"""concat(if(({count_expr}) & 1 = 1, '"', ''),
                   if(({count_expr} + toggle) & 1 = 1, text || '"', {_STRIP_TRAILING_CR}))"""
    )
    return expr(
        f"""(({count_expr}) | toggle) & 1 = 1 AND contains(text, '"')"""
    ) & ~is_well_quoted(balanced_line)
