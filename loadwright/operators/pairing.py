"""Skew-aware joins of a source table and its target on a key that may be duplicated or null."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from loadwright.functions.scalars import all_of
from loadwright.operators.shaping import explode_cases, union_by_name
from loadwright.operators.skew import HotKeys, salted_lookup_join, per_key, tiled_join
from loadwright.workspace import materialize_sized


def source_and_target_values(column: str) -> tuple[Column, Column]:
    """Return the source and target columns for ``column`` in the output of ``Pairing.pairs``."""
    return col(f"source_{column}"), col(f"target_{column}")


def row_counts_per_side() -> list[Column]:
    """Return the ``in_source`` and ``in_target`` row count aggregates for ``Pairing.stacked``."""
    return [
        expr("count_if(from_source) AS in_source"),
        expr("count_if(NOT from_source) AS in_target"),
    ]


class Pairing:
    """Matches source and target rows into *pairs* with equal non-null join keys.

    A duplicate key produces every combination, and an unmatched source row is *missing*. A key that
    is hot on both sides is a *many-to-many hot key*: it has far more pairs than rows, so checks count
    its pairs without materializing them. Hot-key rows are materialized once and reused, so each table
    is scanned at most three times: to find its hot keys, to extract their rows and to read the rest.
    """

    def __init__(
        self,
        source: DataFrame,
        target: DataFrame,
        keys: Sequence[str] = ("id",),
        hot_keys: Sequence[HotKeys] | None = None,
    ):
        self.keys = list(keys)
        source_keys = source.select(*keys)
        target_keys = target.select(*keys)
        if source_keys.dtypes != target_keys.dtypes:
            key_casts = {
                key: col(key).cast(dtype)
                for key, dtype in source_keys.union(target_keys).dtypes
            }
            source = source.withColumns(key_casts)
            target = target.withColumns(key_casts)
        self.source = source
        self.target = target
        self._busy = hot_keys
        self._busy_rows: list[DataFrame] | None = None

    @property
    def busy(self) -> Sequence[HotKeys]:
        """The hot keys of the source and the target, computed on first access."""
        if self._busy is None:
            self._busy = HotKeys.find(self.keys, self.source, self.target)
        return self._busy

    @property
    def busy_rows(self) -> list[DataFrame]:
        """The source and target rows whose key is hot on either side."""
        if self._busy_rows is None:
            is_hot = (self.busy[0] | self.busy[1]).is_busy()
            self._busy_rows = [
                materialize_sized(df.filter(is_hot))
                for df in (self.source, self.target)
            ]
        return self._busy_rows

    def has_key(self) -> Column:
        return all_of(col(key).isNotNull() for key in self.keys)

    def swapped(self) -> "Pairing":
        """Return a pairing with the source and target swapped."""
        return Pairing(self.target, self.source, self.keys, self.busy[::-1])

    def split(self) -> tuple["Pairing", "Pairing | None"]:
        """Split into a pairing without many-to-many hot keys and one with only those keys, if any."""
        many_to_many_keys = self.busy[0].meeting(self.busy[1])
        if not many_to_many_keys:
            return self, None
        is_many_to_many = many_to_many_keys.is_busy() & self.has_key()
        remaining_hot_keys = [hot_keys - many_to_many_keys for hot_keys in self.busy]
        regular_pairing = Pairing(
            self.source.filter(~is_many_to_many),
            self.target.filter(~is_many_to_many),
            self.keys,
            remaining_hot_keys,
        )
        regular_pairing._busy_rows = [
            df.filter(~is_many_to_many) for df in self.busy_rows
        ]
        return regular_pairing, _HotKeyPairing(
            *(df.filter(is_many_to_many) for df in self.busy_rows), self.keys, self.busy
        )

    def missing(self) -> DataFrame:
        """Return the source rows with no match in the target, including duplicates."""
        return salted_lookup_join(
            self.source, self._target_keys(), self.keys, "left_anti", self.busy[0]
        )

    def marked(self, columns: Sequence[str]) -> DataFrame:
        """Return the keys and ``columns`` of every source row, with an ``is_missing`` flag."""
        lookup_df = self._target_keys().withColumn("is_missing", lit(False))
        source_df = self.source.select(*self.keys, *columns)
        return salted_lookup_join(
            source_df, lookup_df, self.keys, "left", self.busy[0]
        ).fillna({"is_missing": True})

    def stacked(self, columns: Sequence[str]) -> DataFrame:
        """Union the keys and ``columns`` of both tables, with a ``from_source`` flag."""
        return union_by_name(
            df.select(*self.keys, *columns, lit(from_source).alias("from_source"))
            for df, from_source in ((self.source, True), (self.target, False))
        )

    def per_key(
        self, columns: Sequence[str], transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a chain of per-key aggregations to the ``stacked`` tables, avoiding a join."""
        return per_key(self.stacked(columns), self.busy[0] | self.busy[1], transform)

    def pairs(self, columns: Sequence[str], keep_missing: bool = False) -> DataFrame:
        """Return the distinct pairs over ``columns``, each with its ``pair_count``.

        The output has the keys, ``source_<column>``, ``target_<column>``, ``is_paired`` and ``pair_count``.
        Duplicate rows are aggregated before the join to avoid fan-out. With ``keep_missing``,
        unmatched source rows are included with null target values.
        """
        hot_keys = self.busy[0] | self.busy[1]
        pair_dfs = self._ordinary_pairs(hot_keys, columns, keep_missing)
        if hot_keys:
            pair_dfs += self._busy_pairs(hot_keys, columns, keep_missing)
        return union_by_name(pair_dfs).selectExpr(
            "* EXCEPT (_source_copies, _target_copies)",
            "_target_copies IS NOT NULL AS is_paired",
            "_source_copies * coalesce(_target_copies, 1) AS pair_count",
        )

    def pairs_by_column(
        self, cases: Mapping[str, Mapping[str, Column]], keep_missing: bool = False
    ) -> DataFrame:
        """Like ``pairs``, but unpivoted to one row per column with ``column_name`` and its case's fields.

        A case may only reference its own column's source and target values. Many-to-many hot keys are
        joined one column at a time, so the cost scales with each column's cardinality rather than
        with the number of value combinations across columns.
        """

        def unpivot_pairs(
            pairing: Pairing, selected_cases: Mapping[str, Mapping[str, Column]]
        ) -> DataFrame:
            return pairing.pairs(list(selected_cases), keep_missing).select(
                *self.keys,
                "is_paired",
                "pair_count",
                explode_cases("column_name", selected_cases),
            )

        regular_pairing, hot_pairing = self.split()
        pair_dfs = [unpivot_pairs(regular_pairing, cases)]
        if hot_pairing:
            pair_dfs += [
                unpivot_pairs(hot_pairing, {column: case})
                for column, case in cases.items()
            ]
        return union_by_name(pair_dfs)

    def _target_keys(self) -> DataFrame:
        """Return the distinct non-null target keys, with a sort-merge join hint.

        Avoid broadcasting them: keys that look small on disk can build a huge hash table.
        """
        return (
            self.target.filter(self.has_key())
            .select(*self.keys)
            .distinct()
            .hint("merge")
        )

    def _ordinary_pairs(
        self, hot_keys: HotKeys, columns: Sequence[str], keep_missing: bool
    ) -> list[DataFrame]:
        """Join the non-hot keys, reusing one shuffle per side for both the aggregation and the join."""
        repartitioned_dfs = (
            df.filter(~hot_keys.is_busy()).repartition(*self.keys)
            for df in (self.source, self.target)
        )
        left, right = self._versions(columns, *repartitioned_dfs)
        return [left.join(right, self.keys, "left" if keep_missing else "inner")]

    def _busy_pairs(
        self, hot_keys: HotKeys, columns: Sequence[str], keep_missing: bool
    ) -> list[DataFrame]:
        left, right = self._versions(columns, *self.busy_rows)
        pair_dfs = [tiled_join(left, right, self.keys, self.busy)]
        if keep_missing:
            # Safe to broadcast: each side contributes at most MAX_HOT_KEYS keys.
            target_keys = broadcast(right.select(*self.keys).distinct())
            pair_dfs.append(left.join(target_keys, self.keys, "left_anti"))
        return pair_dfs

    def _versions(
        self, columns: Sequence[str], source: DataFrame, target: DataFrame
    ) -> list[DataFrame]:
        """Deduplicate each side, keeping the occurrence count of each distinct row."""
        sides = {"source": source, "target": target.filter(self.has_key())}
        return [
            df.groupBy(
                *self.keys, *(col(name).alias(f"{side}_{name}") for name in columns)
            ).agg(expr(f"count(*) AS _{side}_copies"))
            for side, df in sides.items()
        ]


class _HotKeyPairing(Pairing):
    """A pairing that contains only hot keys, so it skips the scan for non-hot keys."""

    @property
    def busy_rows(self) -> list[DataFrame]:
        return [self.source, self.target]

    def _ordinary_pairs(self, *_) -> list[DataFrame]:
        return []
