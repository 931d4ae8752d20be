"""Individual steps of the localities load, run in isolation so their output can be inspected."""

from pyspark.sql import DataFrame, SparkSession

from loadwright.operators import shaping
from loadwright.operators.constraints import count_nulls, find_duplicate_keys
from loadwright.plans.localities import places
from loadwright.plans.localities.fetch import build_post_requests
from loadwright.plans.localities.load import assign_city_ids
from loadwright.plans.localities.queries import read_place_responses
from loadwright.sources.http import fetch
from loadwright.sources.replay import RecordedService


def http_post_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch states with one POST per country, replaying the latest recorded responses."""
    recorded_responses, _ = read_place_responses(spark, data_dir)
    requests = build_post_requests(
        recorded_responses.select("country"), "recorded:states"
    )
    responses = fetch(
        requests, RecordedService(recorded_responses, ["country"], newest_first=True)
    )
    state_lists = places.STATES_FEED.good(responses).select(
        "country", "envelope.data.states"
    )
    return places.explode_states(state_lists)


def drop_blank_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed states with a non-blank name, which is the key for the city lookup."""
    state_responses, _ = read_place_responses(spark, data_dir)
    return shaping.drop_blank_keys(
        places.explode_states(places.get_latest_state_lists(state_responses)), "state"
    )


def lookup_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per city of each listed state, before any constraint is checked."""
    return places.explode_cities(
        places.join_states_with_cities(*read_place_responses(spark, data_dir))
    )


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of the localities table."""
    return count_nulls(
        lookup_explode(spark, data_dir), ["city", "state", "state_code", "country"]
    )


def unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate cities within each country and state code."""
    return find_duplicate_keys(
        lookup_explode(spark, data_dir), ["country", "city", "state_code"]
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate key to each city, including those in countries that the load rejects."""
    return assign_city_ids(
        places.join_states_with_cities(*read_place_responses(spark, data_dir))
    )
