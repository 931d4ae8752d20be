"""Write localities by per-country overwrite with constraint checks, or by an upsert that preserves ids."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from loadwright.functions.scalars import all_of, holds, total
from loadwright.operators.numbering import add_row_numbers, running_totals
from loadwright.operators.shaping import union_by_name
from loadwright.operators.skew import HotKeys, salted_lookup_join
from loadwright.plans.localities.places import (
    CITIES_FEED,
    STATES_FEED,
    explode_cities,
    join_states_with_cities,
    violations,
)
from loadwright.sinks.loads import log_preview
from loadwright.sinks.tables import Table
from loadwright.sources.responses import quarantine_rejects
from loadwright.sources.tables import SCHEMAS
from loadwright.workspace import materialize, materialize_sized

log = logging.getLogger(__name__)

LOCALITY_COLUMNS = ("id", "city", "state", "state_code", "country")
PREVIEW_ROWS = 5
# Number of partitions, assigned by hashing the country. Existing tables depend on this value.
COUNTRY_BUCKETS = 16


@dataclass(frozen=True)
class LocalitiesLoadResult:
    """Summary of a load. Countries in ``rejected_countries`` kept their existing rows."""

    rows_inserted: int
    rejected_countries: DataFrame
    preview: DataFrame


def assign_city_ids(states: DataFrame) -> DataFrame:
    """Explode ``join_states_with_cities`` output and assign ids from 1 per country, by state and city position.

    Only states are ranked: a city's id is its position plus the number of cities in preceding states.
    """
    ranked = running_totals(
        states, ["state_pos"], {"cities_so_far": size("cities")}, within=["country"]
    )
    cities = explode_cities(
        ranked.withColumn("cities_before", expr("cities_so_far - size(cities)"))
    )
    return cities.selectExpr("cities_before + city_pos AS id", *LOCALITY_COLUMNS[1:])


def load_localities(
    state_responses: DataFrame,
    city_responses: DataFrame,
    table: Table,
    rejects: Table,
    run_no: int | None = None,
) -> LocalitiesLoadResult:
    """Overwrite the rows of each country whose cities are all non-null and unique within their state.

    Countries that violate a constraint or have no cities keep their existing rows. Failed calls go to
    ``rejects`` without failing the load. All countries are updated in a single commit, and only the
    affected buckets are rewritten. If ``run_no`` is given, it is stored as a column; rows that predate
    the column are backfilled with 0.
    """
    parsed_responses = STATES_FEED.parse_once(state_responses), CITIES_FEED.parse_once(
        city_responses
    )
    quarantine_rejects(rejects, *parsed_responses)
    states = materialize(
        join_states_with_cities(*parsed_responses).filter("size(cities) > 0")
    )
    rejected_countries = materialize_sized(
        violations(explode_cities(states)).select("country").distinct()
    )
    valid_states = states.join(rejected_countries, "country", "left_anti")
    rows = assign_city_ids(valid_states)
    if run_no is not None:
        rows = rows.withColumn("run_no", lit(run_no))
    _overwrite_countries(rows, valid_states.select("country").distinct(), table)

    (rows_inserted,) = valid_states.agg(total(size("cities"))).first()
    log.info("%s: %d rows inserted", table.path, rows_inserted)
    return LocalitiesLoadResult(
        rows_inserted,
        rejected_countries,
        log_preview(table, PREVIEW_ROWS, ["country", "id"]),
    )


def _overwrite_countries(rows: DataFrame, countries: DataFrame, table: Table) -> None:
    """Overwrite the given countries. A table with another layout (e.g. from another tool) is fully rewritten once."""
    bucket = pmod(xxhash64("country"), lit(COUNTRY_BUCKETS))
    if not table.exists():
        table.replace_partitions(rows, bucket)
        return

    def union_with_other_countries(existing: DataFrame) -> DataFrame:
        retained = salted_lookup_join(existing, countries, ["country"], "left_anti")
        return rows.union(retained.select(*rows.columns))

    if table.is_partitioned() and table.columns() == rows.columns:
        affected_buckets = [
            bucket_id for (bucket_id,) in countries.select(bucket).distinct().collect()
        ]
        table.replace_partitions(
            union_with_other_countries(table.read_partitions(affected_buckets)), bucket
        )
    else:
        existing = table.read()
        existing = (
            existing
            if "run_no" in existing.columns
            else existing.withColumn("run_no", lit(0))
        )
        table.publish(table.stage(union_with_other_countries(existing), bucket))


def merge_localities(
    state_responses: DataFrame,
    city_responses: DataFrame,
    table: Table,
    quarantine: Table,
) -> DataFrame:
    """Upsert fetched cities on (country, state_code, city), recording each row's ``merge_result``.

    Existing rows keep their ids, and new rows get consecutive ids after the current maximum.
    ``quarantine`` is overwritten with this run's duplicates and rows with a null key column.
    """
    key = ["country", "state_code", "city"]
    position_cols = ["country", "state_pos", "city_pos"]
    incoming = explode_cities(
        materialize(join_states_with_cities(state_responses, city_responses))
    )
    candidates, excluded = _split_dedup_candidates(incoming, key, position_cols)
    ranked = candidates.withColumn(
        "is_repeat",
        row_number().over(Window.partitionBy(*key).orderBy(*position_cols)) > 1,
    )
    existing = table.read_or_empty(SCHEMAS["localities"]).select(*LOCALITY_COLUMNS)
    # Keep duplicates in the join so that the merge and the quarantine share one shuffle by key.
    joined = materialize(
        existing.withColumnRenamed("state", "old_state")
        .join(ranked, key, "full")
        .withColumn("state", coalesce("state", "old_state"))
        .drop("old_state")
    )
    # The join emits each duplicate once per existing row with the same key.
    duplicates = joined.filter("is_repeat").select(*incoming.columns).distinct()
    reason = "if(city IS NULL OR state_code IS NULL, 'null_key', 'repeated') AS reason"
    quarantine.replace(
        union_by_name([excluded, duplicates]).selectExpr(
            *position_cols, "state", "state_code", "city", reason
        )
    )

    merged = joined.filter("is_repeat IS NOT true").drop("is_repeat")
    max_id = existing.agg(coalesce(F.max("id"), lit(0))).scalar()
    inserted = add_row_numbers(
        merged.filter("id IS NULL").drop("id"), position_cols, "new_no"
    )
    table.replace(
        union_by_name([merged.filter("id IS NOT NULL"), inserted])
        .withColumn("id", coalesce("id", col("new_no") + max_id))
        .selectExpr(
            *LOCALITY_COLUMNS,
            """CASE WHEN new_no IS NOT NULL THEN 'inserted' WHEN city_pos IS NULL THEN 'unseen'
                    ELSE 'matched' END AS merge_result""",
        )
    )
    return table.read()


def _split_dedup_candidates(
    cities: DataFrame, key: Sequence[str], position_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split cities into possible first occurrences of their key and rows excluded without a shuffle.

    Excluded rows have a null key column or are later duplicates of a hot key, either of which would skew
    one task. Only the first position of each hot key is broadcast, so at most ``MAX_HOT_KEYS`` rows.
    """
    non_null_rows = cities.dropna(subset=key)
    position = struct(*position_cols)
    (hot_keys,) = HotKeys.find(key, non_null_rows)
    first_positions = (
        non_null_rows.filter(hot_keys.is_busy())
        .groupBy(*key)
        .agg(F.min(position).alias("first_place"))
    )
    joined = cities.join(broadcast(first_positions), list(key), "left")
    has_key = all_of(col(name).isNotNull() for name in key)
    is_candidate = has_key & ~holds(position > col("first_place"))
    return joined.filter(is_candidate).drop("first_place"), joined.filter(
        ~is_candidate
    ).drop("first_place")
