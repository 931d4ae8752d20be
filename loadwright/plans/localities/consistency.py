"""Validate users' city and state against the localities table and resolve mismatches.

Localities is a small dimension table relative to users. No join here forces a broadcast: the planner
broadcasts it while it is below the size threshold, and above that the hot city keys are salted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from loadwright.functions.scalars import folded, safe_divide, total
from loadwright.operators.shaping import union_by_name
from loadwright.operators.skew import salted_lookup_join
from loadwright.operators.spelling import find_fuzzy_matches
from loadwright.sinks.tables import Table
from loadwright.workspace import materialize


def candidate_states(localities: DataFrame) -> DataFrame:
    """Return each city's ``localities`` count and a ``states`` map from state code to state name.

    If two countries share a state code, the name that sorts first is used.
    """
    sorted_states = expr("sort_array(collect_set(struct(state_code, state))) AS places")
    dedup_by_code_sql = "filter(places, (place, n) -> NOT place.state_code <=> get(places, n - 1).state_code)"
    return (
        localities.groupBy("city")
        .agg(count("*").alias("localities"), sorted_states)
        .selectExpr(
            "city", "localities", f"map_from_entries({dedup_by_code_sql}) AS states"
        )
    )


def find_inconsistent_users(users: DataFrame, localities: DataFrame) -> DataFrame:
    """Return users whose city and state code match no locality, with the reason in ``problem``."""
    return (
        salted_lookup_join(
            users.select("id", "city", "state_code"),
            candidate_states(localities),
            ["city"],
        )
        .filter("states[state_code] IS NULL")
        .selectExpr(
            "id",
            "city",
            "state_code",
            """CASE WHEN city IS NULL OR state_code IS NULL THEN 'incomplete'
                    WHEN states IS NULL THEN 'unknown_city' ELSE 'wrong_state' END AS problem""",
            "coalesce(localities, 0) AS candidate_states",
        )
    )


def find_ambiguous_city_names(users: DataFrame, localities: DataFrame) -> DataFrame:
    """Return city names found in multiple states, counting their users and those matching none of the states."""
    user_counts = users.groupBy("city", "state_code").agg(count("*").alias("users"))
    is_unmatched = expr("array_contains(state_codes, state_code) IS NOT true")
    return (
        candidate_states(localities)
        .selectExpr(
            "city",
            "bigint(size(states)) AS state_count",
            "map_keys(states) AS state_codes",
        )
        .filter("state_count > 1")
        .join(user_counts, "city", "left")
        .groupBy("city", "state_count", "state_codes")
        .agg(
            total("users").alias("user_count"),
            total(when(is_unmatched, col("users"))).alias("stranded_count"),
        )
    )


def repair_states(
    users: DataFrame, localities: DataFrame, corrected_table: Table, review_table: Table
) -> DataFrame:
    """Write users to ``corrected_table``, fixing their state where their city matches exactly one locality.

    ``verdict`` is 'confirmed', 'repaired', 'ambiguous' or 'unknown'. Ambiguous and unknown users
    are left unchanged and are also written to ``review_table``.
    """
    users = users.drop("verdict")
    corrected_table.replace(
        salted_lookup_join(users, candidate_states(localities), ["city"])
        .selectExpr(
            "*",
            """CASE WHEN states IS NULL THEN 'unknown'
                    WHEN states[state_code] IS NOT NULL THEN 'confirmed'
                    WHEN localities = 1 THEN 'repaired' ELSE 'ambiguous' END AS verdict""",
        )
        .withColumn(
            "state_code",
            expr("if(verdict = 'repaired', map_keys(states)[0], state_code)"),
        )
        .withColumn("state", expr("coalesce(states[state_code], state)"))
        .selectExpr(*users.columns, "verdict")
    )
    corrected_users = corrected_table.read()
    review_table.replace(corrected_users.filter("verdict IN ('ambiguous', 'unknown')"))
    return corrected_users


def suggest_city_spellings(
    users: DataFrame, localities: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest known city for each user with an unknown one, ignoring case and surrounding spaces.

    Ties on edit distance are broken by preferring the user's own state, then by name. Each distinct
    spelling is matched only once, regardless of how many users share it.
    """
    # A struct join key also matches when the state code is null.
    lookup_key = struct(folded("city").alias("word"), "state_code")
    unmatched_users = materialize(
        users.filter("city != ''")
        .join(localities, "city", "left_anti")
        .select("id", "city", lookup_key.alias("question"))
    )
    known_cities = localities.select(
        folded("city").alias("name"),
        col("city").alias("suggested_city"),
        col("state_code").alias("known_code"),
    )
    distinct_keys = unmatched_users.select("question", "question.word").distinct()
    unknown_names = distinct_keys.select("word").distinct()
    known_names = known_cities.select("name").distinct()
    best_matches = (
        find_fuzzy_matches(unknown_names, known_names, max_distance)
        .join(known_cities, "name")
        .join(distinct_keys, "word")
        .groupBy("question")
        .agg(
            expr(
                "min(struct(distance, NOT known_code <=> question.state_code, suggested_city))"
            ).alias("best")
        )
    )
    return salted_lookup_join(unmatched_users, best_matches, ["question"]).select(
        "id", "city", "best.suggested_city", "best.distance"
    )


def estimate_state_shares(
    users: DataFrame, localities: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Estimate each state's ``weight`` by allocating users with a mismatched state to their city's states.

    Uses expectation maximisation: each iteration splits a city's mismatched users in proportion to the
    current weights. Users are aggregated once, so the iterations process at most one row per locality.
    """
    city_states = localities.select("city", "state_code")
    user_counts = users.groupBy("city", "state_code").agg(count("*").alias("users"))
    city_window = Window.partitionBy("city")
    state_window = Window.partitionBy("state_code")
    # Group users whose state is not a candidate for their city under a null state code.
    validated_counts = (
        user_counts.join(candidate_states(localities), "city")
        .withColumn(
            "state_code", expr("if(states[state_code] IS NULL, NULL, state_code)")
        )
        .drop("states")
    )
    initial_counts = materialize(
        union_by_name([validated_counts, city_states])
        .groupBy("city", "state_code")
        .agg(total("users").alias("users"))
        .withColumn(
            "loose", F.sum(expr("if(state_code IS NULL, users, 0)")).over(city_window)
        )
        .filter("state_code IS NOT NULL")
        .withColumn("settled", F.sum("users").over(state_window))
    )

    allocations = initial_counts.filter("loose > 0").withColumn("weight", lit(1.0))
    allocated_users = col("loose") * col("weight") / F.sum("weight").over(city_window)
    updated_weight = col("settled") + F.sum("received").over(state_window)
    for _ in range(num_iterations):
        allocations = allocations.withColumn("received", allocated_users).withColumn(
            "weight", updated_weight
        )

    weights = materialize(
        union_by_name(
            [
                initial_counts.select("state_code", "users"),
                allocations.select("state_code", "received"),
            ]
        )
        .groupBy("state_code")
        .agg(
            total("users").alias("settled_count"),
            (total("users") + total("received")).alias("weight"),
        )
    )
    return weights.withColumn(
        "share", safe_divide(col("weight"), weights.agg(F.sum("weight")).scalar())
    )
