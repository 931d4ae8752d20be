"""Parse places API responses (states per country, cities per state) and flatten them into rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

from loadwright.functions.json_values import build_schema_from_paths
from loadwright.functions.scalars import all_matching_labels
from loadwright.operators.shaping import (
    drop_blank_keys,
    explode_with_position,
    get_latest_per_key,
)
from loadwright.sources.responses import FeedSpec

# Sort columns that determine the latest valid response to a request; the highest value wins.
RECENCY_ORDER = ("fetched_at", "response_id")


def _places_feed(name: str, payload_type: DataType) -> FeedSpec:
    envelope_schema = StructType().add("error", BooleanType()).add("data", payload_type)
    return FeedSpec(
        name, "status < 400", envelope_schema, payload="data", error_flag="error"
    )


STATES_FEED = _places_feed(
    "states",
    StructType().add(
        "states", ArrayType(build_schema_from_paths(["name", "state_code"]))
    ),
)
CITIES_FEED = _places_feed("cities", ArrayType(StringType()))


def get_latest_state_lists(state_responses: DataFrame) -> DataFrame:
    """Return the latest valid ``states`` array for each country."""
    state_lists = STATES_FEED.good(state_responses).select(
        "country", *RECENCY_ORDER, "envelope.data.states"
    )
    return get_latest_per_key(state_lists, ["country"], RECENCY_ORDER)


def get_latest_city_lists(city_responses: DataFrame) -> DataFrame:
    """Return the latest valid ``cities`` array for each country and state name."""
    city_lists = CITIES_FEED.good(city_responses).selectExpr(
        "country", "state", *RECENCY_ORDER, "envelope.data AS cities"
    )
    return get_latest_per_key(city_lists, ["country", "state"], RECENCY_ORDER)


def explode_states(state_lists: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode state lists into rows of ``country``, ``state_pos``, ``state`` and ``state_code``."""
    state_arrays = state_lists.select(*keep, "country", "states")
    return explode_with_position(
        state_arrays, "states", "state_pos", "entry"
    ).selectExpr(
        *keep, "country", "state_pos", "entry.name AS state", "entry.state_code"
    )


def join_states_with_cities(
    state_responses: DataFrame, city_responses: DataFrame
) -> DataFrame:
    """Join each state to its ``cities`` array, dropping states with a blank name or no valid city response."""
    states = drop_blank_keys(
        explode_states(get_latest_state_lists(state_responses)), "state"
    )
    return states.join(
        get_latest_city_lists(city_responses).drop(*RECENCY_ORDER), ["country", "state"]
    )


def explode_cities(states: DataFrame) -> DataFrame:
    """Explode ``join_states_with_cities`` output into one row per ``city``, keeping nulls and duplicates."""
    return explode_with_position(states, "cities", "city_pos", "city")


def violations(cities: DataFrame) -> DataFrame:
    """Return not-null and uniqueness violations in ``explode_cities`` output, one row per key and rule."""
    city = col("city")
    state_code = col("state_code")
    rules = {
        "null_city": city.isNull(),
        "null_state_code": state_code.isNull(),
        "repeated": (col("row_count") > 1) & city.isNotNull() & state_code.isNotNull(),
    }
    return (
        cities.groupBy("country", state_code, city)
        .agg(count("*").alias("row_count"))
        .withColumn("rule_name", explode(all_matching_labels(rules)))
        .select("country", state_code, city, "rule_name", "row_count")
    )


def summarize_lookup_outcomes(
    state_responses: DataFrame, city_responses: DataFrame
) -> DataFrame:
    """Summarize each listed state's city lookups: number of ``calls``, ``outcome`` and ``city_count``."""
    lookup_stats = (
        CITIES_FEED.assess(drop_blank_keys(city_responses, "state"))
        .groupBy("country", "state")
        .agg(
            count("*").alias("asked"),
            expr(
                f"max_by(size(envelope.data), struct({', '.join(RECENCY_ORDER)}))"
                " FILTER (WHERE reason IS NULL) AS listed"
            ),
        )
    )
    states = explode_states(get_latest_state_lists(state_responses))
    return states.join(lookup_stats, ["country", "state"], "left").selectExpr(
        *states.columns,
        "coalesce(asked, 0) AS calls",
        """CASE WHEN coalesce(state, '') = '' THEN 'skipped' WHEN asked IS NULL THEN 'not_asked'
                WHEN listed IS NULL THEN 'failed' WHEN listed = 0 THEN 'empty'
                ELSE 'found' END AS outcome""",
        "coalesce(listed, 0L) AS city_count",
    )
