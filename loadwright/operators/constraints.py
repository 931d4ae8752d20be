"""Unique key and not-null constraints, which Parquet tables cannot enforce natively."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from loadwright.functions.scalars import all_of, label
from loadwright.operators.shaping import union_by_name


class ConstraintError(Exception):
    """Raised when rows violate the constraints of their target table."""


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Rows with a null in any key column are ignored."""
    non_null_df = df.filter(all_of(col(key).isNotNull() for key in keys))
    return (
        non_null_df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name`` and ``null_count`` for each column. Empty strings do not count as null."""
    counts_df = df.agg(*(count_if(col(name).isNull()).alias(name) for name in columns))
    return counts_df.unpivot([], list(columns), "column_name", "null_count")


@dataclass(frozen=True)
class Constraints:
    """Constraints that every version of a table must satisfy."""

    not_null: Sequence[str] = ()
    unique: Sequence[Sequence[str]] = ()

    @classmethod
    def primary_key(cls, *keys: str) -> "Constraints":
        return cls(not_null=keys, unique=[keys])

    def enforce(self, df: DataFrame) -> None:
        """Check all constraints in one job and raise ``ConstraintError`` listing any that are violated."""
        check_dfs = [
            find_duplicate_keys(df, keys).agg(
                lit(f"repeated ({', '.join(keys)})").alias("rule"),
                F.count("*").alias("cases"),
            )
            for keys in self.unique
        ]
        if self.not_null:
            check_dfs.append(
                count_nulls(df, self.not_null).select(
                    label("null ", col("column_name")).alias("rule"),
                    col("null_count").alias("cases"),
                )
            )
        violations = (
            union_by_name(check_dfs).filter("cases > 0").collect() if check_dfs else []
        )
        if violations:
            raise ConstraintError(
                "; ".join(f"{rule}: {count}" for rule, count in sorted(violations))
            )
