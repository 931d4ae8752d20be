"""Build localities from the state and city response streams, regardless of arrival order.

A stream-stream join cannot do this, because a newer list must retract rows produced by the older one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from loadwright.operators.shaping import (
    drop_blank_keys,
    get_latest_per_key,
    union_by_name,
)
from loadwright.plans.localities.places import (
    CITIES_FEED,
    RECENCY_ORDER,
    STATES_FEED,
    explode_cities,
    explode_states,
)
from loadwright.streaming.runtime import (
    AVAILABLE_NOW,
    MergeOnReadTable,
    prefilter_by_batch_keys,
    start,
)
from loadwright.workspace import materialize, materialize_sized

_LOCALITY_COLUMNS = ("country", "state", "state_code", "city")


class CurrentLists(MergeOnReadTable):
    """The latest valid response for each request. ``state`` is null for a country's list of states."""

    schema = (
        "country string, state string, fetched_at timestamp_ntz, response_id bigint, "
        "states array<struct<name: string, state_code: string>>, cities array<string>"
    )

    @staticmethod
    def fold(changes: DataFrame) -> DataFrame:
        return get_latest_per_key(changes, ["country", "state"], RECENCY_ORDER)


class Localities(MergeOnReadTable):
    """One row per city and state. ``copies`` counts its occurrences in the current lists."""

    schema = (
        "country string, state string, state_code string, city string, copies bigint"
    )

    @staticmethod
    def fold(changes: DataFrame) -> DataFrame:
        return (
            changes.groupBy(*_LOCALITY_COLUMNS)
            .agg(F.sum("copies").alias("copies"))
            .filter("copies != 0")
        )


def assemble_localities(
    state_responses: DataFrame,
    city_responses: DataFrame,
    localities: Localities,
    lists: CurrentLists,
    checkpoint: str,
    poll: str | None = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that incrementally updates the localities from each micro-batch of state and city lists."""
    common_columns = ["country", *RECENCY_ORDER]
    valid_responses = union_by_name(
        [
            STATES_FEED.good(state_responses).selectExpr(
                *common_columns, "envelope.data.states"
            ),
            CITIES_FEED.good(city_responses).selectExpr(
                *common_columns, "state", "envelope.data AS cities"
            ),
        ]
    )

    def write_batch(batch: DataFrame, batch_tag: str) -> None:
        new_lists = materialize_sized(batch)
        # Write the localities first, because their deltas depend on the lists as they were before this batch.
        if not localities.has(batch_tag):
            old_lists = prefilter_by_batch_keys(
                lists.changes(), new_lists, "country"
            ).join(new_lists, "country", "left_semi")
            localities.add(
                localities.fold(
                    _compute_city_deltas(
                        old_lists, union_by_name([old_lists, new_lists])
                    )
                ),
                batch_tag,
            )
        lists.add(new_lists, batch_tag)

    return start(valid_responses, write_batch, checkpoint, poll)


def _compute_city_deltas(old_lists: DataFrame, all_lists: DataFrame) -> DataFrame:
    """Return the city rows to insert (positive ``copies``) and to retract (negative ``copies``).

    The old and new snapshots are compared as mappings from a state to the response id of its city
    list. Only the city lists of changed mappings are exploded, regardless of the country's size.
    """
    snapshots = materialize(
        union_by_name(
            CurrentLists.fold(lists.drop("cities")).withColumn("sign", lit(sign))
            for sign, lists in ((-1, old_lists), (1, all_lists))
        )
    )
    city_list_keys = ["country", "state", "response_id"]
    changed_mappings = (
        drop_blank_keys(explode_states(snapshots, keep=["sign"]), "state")
        .join(snapshots.select("sign", *city_list_keys), ["sign", "country", "state"])
        .groupBy(*city_list_keys, "state_code")
        .agg(F.sum("sign").alias("copies"))
        .filter("copies != 0")
    )
    with_cities = changed_mappings.join(
        all_lists.select(*city_list_keys, "cities"), city_list_keys
    )
    # Deduplicate so that a response delivered twice is only counted once.
    return explode_cities(with_cities.distinct()).dropna(subset=_LOCALITY_COLUMNS)
