"""Localities jobs that run on a dataset directory and write to scratch tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadwright.plans.localities import consistency, load, places
from loadwright.plans.localities.fetch import Endpoint, fetch_places, refresh_localities
from loadwright.plans.localities.state_model import predict_states
from loadwright.sinks.tables import Table
from loadwright.sources.replay import RecordedService
from loadwright.sources.tables import read_dataset_table
from loadwright.workspace import scratch_database


def read_place_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw responses from the states and cities endpoints."""
    return (
        read_dataset_table(spark, data_dir, "state_responses"),
        read_dataset_table(spark, data_dir, "city_responses"),
    )


def read_users_and_localities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_dataset_table(spark, data_dir, "stored_users"),
        read_dataset_table(spark, data_dir, "localities"),
    )


def localities_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load localities and assign ids for every country that satisfies the table's constraints."""
    table = Table.scratch(spark, "localities")
    rejects = Table.scratch(spark, "rejects")
    load.load_localities(*read_place_responses(spark, data_dir), table, rejects)
    return table.read().select("country", "id", "city", "state", "state_code")


def localities_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored localities to a catalog table and return it after two fetch-and-reload runs."""
    table_name = f"{scratch_database(spark)}.localities"
    rejects = Table.scratch(spark, "rejects")
    read_dataset_table(spark, data_dir, "localities").write.saveAsTable(table_name)
    recorded_responses = read_place_responses(spark, data_dir)
    landing_tables = _scratch_landing_tables(spark)
    for run_no, newest_first in ((1, False), (2, True)):
        refresh_localities(
            recorded_responses[0],
            *_build_replay_endpoints(recorded_responses, landing_tables, newest_first),
            run_no,
            table_name,
            rejects,
        )
    return spark.table(table_name).select(
        "country", "id", "city", "state", "state_code", "run_no"
    )


def localities_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetched cities into a copy of the stored localities."""
    table = Table.scratch(spark, "localities")
    quarantine = Table.scratch(spark, "set-aside")
    table.replace(read_dataset_table(spark, data_dir, "localities"))
    return load.merge_localities(
        *read_place_responses(spark, data_dir), table, quarantine
    )


def locality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate violations that cause a country's load to be rejected."""
    states = places.join_states_with_cities(*read_place_responses(spark, data_dir))
    return places.violations(places.explode_cities(states))


def city_lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each state's city lookup, showing which states a load omits."""
    return places.summarize_lookup_outcomes(*read_place_responses(spark, data_dir))


def http_place_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the states and cities of every recorded country by replaying the latest responses."""
    recorded_responses = read_place_responses(spark, data_dir)
    return fetch_places(
        recorded_responses[0],
        *_build_replay_endpoints(
            recorded_responses, _scratch_landing_tables(spark), newest_first=True
        ),
    )


def city_state_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose city is not in their reported state."""
    return consistency.find_inconsistent_users(
        *read_users_and_localities(spark, data_dir)
    )


def ambiguous_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city names found in multiple states, with counts of users whose state cannot be repaired."""
    return consistency.find_ambiguous_city_names(
        *read_users_and_localities(spark, data_dir)
    )


def city_state_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's state, corrected from their city where the match is unambiguous."""
    corrected_table = Table.scratch(spark, "users")
    review_table = Table.scratch(spark, "users-to-check")
    users = consistency.repair_states(
        *read_users_and_localities(spark, data_dir), corrected_table, review_table
    )
    return users.select("id", "city", "state", "state_code", "verdict")


def city_spelling_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unknown city to the closest known city within an edit distance of two."""
    return consistency.suggest_city_spellings(
        *read_users_and_localities(spark, data_dir)
    )


def state_share_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of users per state, adjusting for users whose reported state is wrong."""
    return consistency.estimate_state_shares(
        *read_users_and_localities(spark, data_dir)
    )


def learn_state_for_ambiguous_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely state for each user whose city name exists in multiple states."""
    model_table = Table.scratch(spark, "state-models")
    return predict_states(*read_users_and_localities(spark, data_dir), model_table)


def _scratch_landing_tables(spark: SparkSession) -> tuple[Table, Table]:
    return Table.scratch(spark, "states"), Table.scratch(spark, "cities")


def _build_replay_endpoints(
    recorded_responses: Sequence[DataFrame],
    landing_tables: Sequence[Table],
    newest_first: bool,
) -> list[Endpoint]:
    """Build states and cities endpoints that replay each request's earliest or latest recorded response."""
    request_keys = {"states": ["country"], "cities": ["country", "state"]}
    return [
        Endpoint(
            f"recorded:{name}",
            RecordedService(responses, keys, newest_first=newest_first),
            landing_table,
        )
        for (name, keys), responses, landing_table in zip(
            request_keys.items(), recorded_responses, landing_tables
        )
    ]
