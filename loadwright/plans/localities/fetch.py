"""Fetch each country's states, then each state's cities, from the places API."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, to_json

from loadwright.operators.shaping import drop_blank_keys, union_by_name
from loadwright.plans.localities.load import LocalitiesLoadResult, load_localities
from loadwright.plans.localities.places import (
    CITIES_FEED,
    STATES_FEED,
    explode_states,
    get_latest_state_lists,
)
from loadwright.sinks.tables import Table, open_table
from loadwright.sources.http import CallPolicy, Service, fetch_and_store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Endpoint:
    """A URL that accepts a JSON body, with its HTTP service and the landing table for its responses."""

    url: str
    service: Service
    table: Table

    def ask(self, parameters: DataFrame, policy: CallPolicy, run_no: int) -> DataFrame:
        """POST each distinct row with no stored response in this run, and return all of the run's responses."""
        requests = build_post_requests(parameters, self.url)
        return fetch_and_store(
            requests, parameters.columns, self.service, self.table, policy, run_no
        )


def build_post_requests(parameters: DataFrame, url: str) -> DataFrame:
    """Build one request per distinct row, serializing its columns as the JSON body."""
    body = to_json(struct(*parameters.columns))
    return parameters.distinct().withColumns({"url": lit(url), "json_body": body})


def fetch_places(
    countries: DataFrame,
    states_endpoint: Endpoint,
    cities_endpoint: Endpoint,
    policy: CallPolicy = CallPolicy(),
    run_no: int = 1,
) -> DataFrame:
    """Fetch and store state and city responses in the format that the localities load expects.

    Returns one row per API call in the run, with its request parameters, ``status``, ``is_good`` and,
    for valid responses, ``item_count``. ``state`` is null for calls to the states endpoint.
    """
    state_responses, city_responses = _fetch_states_and_cities(
        countries, states_endpoint, cities_endpoint, policy, run_no
    )
    summary_specs = (
        (STATES_FEED.assess(state_responses), "string(NULL)", "envelope.data.states"),
        (CITIES_FEED.assess(city_responses), "state", "envelope.data"),
    )
    return union_by_name(
        responses.selectExpr(
            "country",
            f"{state_expr} AS state",
            "status",
            "reason IS NULL AS is_good",
            f"if(reason IS NULL, coalesce(array_size({items_path}), 0L), NULL) AS item_count",
        )
        for responses, state_expr, items_path in summary_specs
    )


def refresh_localities(
    countries: DataFrame,
    states_endpoint: Endpoint,
    cities_endpoint: Endpoint,
    run_no: int,
    table: str,
    rejects: Table,
    policy: CallPolicy = CallPolicy(),
) -> LocalitiesLoadResult:
    """Refetch places and reload them into ``table`` (a name or path), even if another tool created it.

    Only this run's responses are used. Failed lookups go to ``rejects``, and failed or rejected countries
    keep their existing rows. To resume an interrupted run, pass the same ``run_no``.
    """
    responses = _fetch_states_and_cities(
        countries, states_endpoint, cities_endpoint, policy, run_no
    )
    result = load_localities(
        *responses, open_table(rejects.spark, table, in_parts=True), rejects, run_no
    )
    log.info(
        "run %d: %d countries are rejected", run_no, result.rejected_countries.count()
    )
    return result


def _fetch_states_and_cities(
    countries: DataFrame,
    states_endpoint: Endpoint,
    cities_endpoint: Endpoint,
    policy: CallPolicy,
    run_no: int,
) -> tuple[DataFrame, DataFrame]:
    state_responses = states_endpoint.ask(countries.select("country"), policy, run_no)
    named_states = drop_blank_keys(
        explode_states(get_latest_state_lists(state_responses)), "state"
    )
    return state_responses, cities_endpoint.ask(
        named_states.select("country", "state"), policy, run_no
    )
