"""Replay recorded traffic through the same jobs that process live traffic."""

from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import groupby, pairwise
from typing import Self
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    asc,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from loadwright.files import FileSystemClient
from loadwright.functions.csv_fields import is_record, is_well_quoted
from loadwright.functions.scalars import first_matching_label
from loadwright.operators.numbering import add_row_numbers
from loadwright.operators.shaping import union_by_name
from loadwright.sources.csv_files import flag_path
from loadwright.sources.http import RequestAttempt, Service
from loadwright.sources.inbox import FileArrival, format_drop_folder
from loadwright.workspace import create_local_df, scratch_folder, get_shuffle_partitions

LINES_PER_PART = 200_000


class RecordedService(Service):
    """Serves responses from a table of recordings instead of the network.

    A request's nth attempt gets the nth response recorded for its ``keys``; only the first ``calls``
    responses per key are loaded. If the requests have an ``earlier_calls`` column, that many responses
    are skipped. The recordings are joined to the requests, never collected to the driver.
    """

    def __init__(
        self,
        responses: DataFrame,
        keys: Sequence[str],
        calls: int = 1,
        newest_first: bool = False,
    ):
        direction = desc if newest_first else asc
        window = Window.partitionBy(*keys).orderBy(
            direction("fetched_at"), direction("response_id")
        )
        self._keys = list(keys)
        self._answers = (
            responses.withColumn("turn", row_number().over(window))
            .filter(col("turn") <= calls)
            .groupBy(*keys)
            .agg(
                sort_array(collect_list(struct("turn", "status", "body"))).alias(
                    "context"
                )
            )
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        prepared = requests.join(self._answers, self._keys, "left")
        if "earlier_calls" in requests.columns:
            return prepared.withColumn(
                "context", expr("filter(context, call -> call.turn > earlier_calls)")
            )
        return prepared

    @staticmethod
    def send(call: RequestAttempt) -> tuple[int, str | None]:
        recorded = (call.context or [])[call.attempt - 1 :]
        if not recorded or recorded[0]["status"] is None:
            raise ConnectionError("no answer was recorded for this call")
        return recorded[0]["status"], recorded[0]["body"]


def restore_drops(
    drops: DataFrame, lines: DataFrame, lines_per_part: int = LINES_PER_PART
) -> list[FileArrival]:
    """Rebuild the original CSV files from recorded drops, each in its own scratch folder.

    A drop too large for one task is written as a folder named after the file, in which each part file
    holds the header and a consecutive range of lines. A drop with malformed quoting gets a flag file,
    because its original line boundaries cannot be recovered from the CSV. Returns the files in arrival order.
    """
    spark, line = drops.sparkSession, col("line")
    line_stats = lines.groupBy("drop_id").agg(
        ceil(count("*") / lines_per_part).alias("parts"),
        bool_or(is_record(line) & ~is_well_quoted(line)).alias("is_broken"),
    )
    problems = {
        "bad_header": ~is_well_quoted(col("header")),
        "bad_quoting": col("is_broken"),
    }
    drops_with_stats = drops.join(line_stats, "drop_id", "left").fillna({"parts": 1})
    manifest = drops_with_stats.withColumn(
        "problem", first_matching_label(problems)
    ).collect()  # one row per file
    root = scratch_folder(spark, "drops")
    _write_parts(
        [drop for drop in manifest if drop.header is not None],
        lines,
        lines_per_part,
        root,
    )

    fs, arrivals = FileSystemClient(spark, root), []
    for drop in manifest:
        partition_dir = f"{root}/drop_id={drop.drop_id}"
        # Sanitize the recorded file name to prevent path traversal.
        safe_name = (
            quote(drop.file_name, safe=" ") if drop.file_name.strip(".") else "unnamed"
        )
        path = f"{root}/{format_drop_folder(drop.drop_id, drop.arrived_at)}/{safe_name}"
        if drop.header is None:
            fs.write_text(path, "")
        elif drop.parts == 1:
            (only_part,) = fs.parts(partition_dir)
            fs.move(only_part.path, path)
        else:
            fs.move(partition_dir, path)
        if drop.problem:
            fs.write_text(flag_path(path), drop.problem)
        arrivals.append(FileArrival(drop.arrived_at, drop.drop_id, path))
    return sorted(arrivals)


def _write_parts(
    manifest: Sequence[Row], lines: DataFrame, lines_per_part: int, root: str
) -> None:
    """Write the part files of all drops in one job. Headers have a null ``line_id``, so they sort first."""
    drops = create_local_df(
        lines.sparkSession,
        [(drop.drop_id, drop.header, drop.parts) for drop in manifest],
        "drop_id bigint, header string, parts bigint",
    )
    matched_lines = lines.join(drops.drop("header"), "drop_id").fillna({"line": ""})
    part_dfs = [
        drops.selectExpr(
            "drop_id", "explode(sequence(0, parts - 1)) AS part", "header AS line"
        ),
        matched_lines.filter("parts = 1").withColumn("part", lit(0)),
    ]
    if any(drop.parts > 1 for drop in manifest):
        numbered = add_row_numbers(
            matched_lines.filter("parts > 1"),
            ["line_id"],
            "line_no",
            within=["drop_id"],
        )
        part_dfs.append(
            numbered.withColumn("part", expr(f"(line_no - 1) DIV {lines_per_part}"))
        )
    # Zero-pad the part number so that sorting parts by name preserves line order.
    parts = union_by_name(part_dfs).selectExpr(
        "drop_id", "lpad(part, 10, '0') AS part", "line_id", "line"
    )
    repartitioned = parts.repartition(get_shuffle_partitions(lines), "drop_id", "part")
    sorted_lines = repartitioned.sortWithinPartitions(
        "drop_id", "part", "line_id"
    ).drop("line_id")
    sorted_lines.write.partitionBy("drop_id", "part").text(root, lineSep="\n")


def replay_into_folder(
    spark: SparkSession,
    arrivals: Sequence[FileArrival],
    folder: str,
    next_poll: Callable[[datetime], datetime],
) -> Iterator[datetime]:
    """Move restored drops directly into one folder, replacing any existing file of the same name.

    Yields the time of each poll that has new drops, after those drops have been moved.
    """
    fs, mtime_s = FileSystemClient(spark, folder), 0
    for poll_at, group in groupby(
        arrivals, lambda arrival: next_poll(arrival.arrived_at)
    ):
        for arrival in group:
            target_path = f"{folder}/{arrival.file_name}"
            backup_path = f"{arrival.path}.former"
            for source, destination in (
                (target_path, backup_path),
                (arrival.path, target_path),
            ):
                for to_path in (str, flag_path):
                    if fs.exists(to_path(source)):
                        fs.move(to_path(source), to_path(destination))
            # Each version needs a distinct modification time, and some stores only have second precision.
            mtime_s = max(
                mtime_s + 1, int(arrival.arrived_at.replace(tzinfo=UTC).timestamp())
            )
            fs.set_modified(target_path, mtime_s * 1_000)
        yield poll_at


class DeliverySimulator:
    """Simulates file arrivals for a stream by moving folders into an inbox in batches."""

    def __init__(self, spark: SparkSession, batches: Sequence[Sequence[str]]):
        self.inbox = scratch_folder(spark, "inbox")
        self._files = FileSystemClient(spark, self.inbox)
        self._files.make_folder(self.inbox)
        self._batches = batches

    @classmethod
    def of_drops(
        cls, spark: SparkSession, arrivals: Sequence[FileArrival], num_deliveries: int
    ) -> Self:
        """Split restored drops into ``num_deliveries`` deliveries, preserving their order."""
        folders = [arrival.path.rpartition("/")[0] for arrival in arrivals]
        bounds = [len(folders) * i // num_deliveries for i in range(num_deliveries + 1)]
        return cls(spark, [folders[start:end] for start, end in pairwise(bounds)])

    @classmethod
    def of_rows(cls, df: DataFrame, num_deliveries: int) -> Self:
        """Hash-partition rows into ``num_deliveries`` deliveries of Parquet files, in arbitrary order."""
        spark = df.sparkSession
        root = scratch_folder(spark, "deliveries")
        bucket = pmod(xxhash64(*df.columns), lit(num_deliveries))
        df.withColumn("delivery", bucket).write.partitionBy("delivery").parquet(root)
        fs = FileSystemClient(spark, root)
        folders = (
            f"{root}/delivery={delivery_no}" for delivery_no in range(num_deliveries)
        )
        return cls(spark, [[folder] if fs.exists(folder) else [] for folder in folders])

    def __iter__(self) -> Iterator[int]:
        """Move each delivery into the inbox, then yield its index."""
        for delivery_no, folders in enumerate(self._batches):
            for folder in folders:
                self._files.move(folder, f"{self.inbox}/{folder.rpartition('/')[2]}")
            yield delivery_no
