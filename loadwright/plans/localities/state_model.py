"""Predict the state of users with an ambiguous city, using naive Bayes scored out of fold.

The model is a table of log-likelihood weights, computed from counts of the labelled users. A
candidate state's score is the sum of the weights that apply to it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from loadwright.operators.shaping import union_by_name
from loadwright.operators.skew import salted_lookup_join
from loadwright.plans.localities.consistency import candidate_states
from loadwright.sinks.tables import Table
from loadwright.workspace import materialize, materialize_partitions

NUM_FOLDS = 5
# Smoothing pseudo-count for each (city, state) pair.
CITY_PRIOR = 1.0
# Smoothing pseudo-count per state, spread according to the overall university distribution.
UNIVERSITY_PRIOR = 1_000.0

# Model term -> SQL expressions for the (value, state_code) key used to look up a candidate's weight.
_TERMS = {
    "city": ("profile.city", "candidate"),
    "university": ("profile.university", "candidate"),
    "state": ("NULL", "candidate"),
    "employer": ("string(candidate_name <=> profile.company_state)", "NULL"),
}


def predict_states(
    users: DataFrame, localities: DataFrame, model_table: Table
) -> DataFrame:
    """Fit and store the models, and return a ``predicted_code`` for each user in an ambiguous city.

    The label, ``known_code``, is the user's state code if it is valid for their city. A user's
    fold is their id modulo ``NUM_FOLDS``; their model is trained only on the other folds.
    """
    ambiguous_cities = candidate_states(localities).filter("size(states) > 1")
    users = users.select("id", "city", "state_code", "company_state", "university")
    samples = materialize(
        salted_lookup_join(users, ambiguous_cities, ["city"], "inner").selectExpr(
            "id",
            "if(states[state_code] IS NULL, NULL, state_code) AS known_code",
            f"struct(int(pmod(id, {NUM_FOLDS})) AS fold, city, company_state, university) AS profile",
        )
    )
    profile_counts = samples.groupBy("profile", "known_code").agg(
        count("*").alias("users")
    )
    profiles = profile_counts.join(
        ambiguous_cities, col("profile.city") == col("city")
    ).drop("city")
    model_table.replace(fit_models(profiles.filter("known_code IS NOT NULL")))

    profiles_to_score = (
        samples.select("profile", "profile.city")
        .distinct()
        .join(ambiguous_cities, "city")
    )
    predictions = _select_best_candidates(profiles_to_score, model_table.read())
    return salted_lookup_join(samples, predictions, ["profile"]).select(
        "id", "profile.city", "known_code", "predicted_code"
    )


def fit_models(labelled_profiles: DataFrame) -> DataFrame:
    """Fit one model per ``fold``, with a ``weight`` per ``term``, ``value`` and ``state_code``."""
    training_df = labelled_profiles.selectExpr(
        f"explode(array_remove(sequence(0, {NUM_FOLDS - 1}), profile.fold)) AS fold",
        "known_code AS state_code",
        "profile.city",
        "profile.university",
        "users",
        "int(states[known_code] <=> profile.company_state) AS at_home",
        "size(filter(map_values(states), name -> name = profile.company_state)) AS at_any",
        "size(states) - 1 AS others",
    )

    def count_users_by(value_expr: str) -> DataFrame:
        grouped = training_df.groupBy(
            "fold", expr(f"string({value_expr}) AS value"), "state_code"
        )
        return grouped.agg(F.sum("users").alias("users"))

    def compute_weights(term: str, counts: DataFrame, weight_expr: str) -> DataFrame:
        return counts.selectExpr(
            "fold",
            f"'{term}' AS term",
            "value",
            "state_code",
            f"{weight_expr} AS weight",
        )

    # Odds that the employer's state matches the true state, versus an incorrect candidate.
    fold_stats = training_df.groupBy("fold").agg(
        F.sum("users").alias("everybody"),
        expr(
            "(sum(users * at_home) + 2) / (sum(users * (1 - at_home)) + 1) AS true_odds"
        ),
        expr("""(sum(users * (at_any - at_home)) + 1)
               / (sum(users * (others - at_any + at_home)) + 2) AS chance_odds"""),
    )
    employer_odds = fold_stats.selectExpr(
        "*", "'true' AS value", "string(NULL) AS state_code"
    )
    university_counts = (
        count_users_by("university")
        .withColumn("alumni", F.sum("users").over(Window.partitionBy("fold", "value")))
        .join(broadcast(fold_stats), "fold")  # one row per fold
    )
    return union_by_name(
        [
            compute_weights(
                "city", count_users_by("city"), f"log1p(users / {CITY_PRIOR})"
            ),
            compute_weights(
                "university",
                university_counts,
                f"log1p(users / alumni * everybody / {UNIVERSITY_PRIOR})",
            ),
            compute_weights(
                "state", count_users_by("NULL"), f"-log1p(users / {UNIVERSITY_PRIOR})"
            ),
            compute_weights("employer", employer_odds, "ln(true_odds / chance_odds)"),
        ]
    )


def _select_best_candidates(profiles: DataFrame, models: DataFrame) -> DataFrame:
    """Return the highest-scoring candidate per profile, breaking ties by lowest state code.

    Each term gets its own size estimate, so low-cardinality terms are broadcast and never used
    as shuffle keys.
    """
    weights_by_term = materialize_partitions(models, "term", _TERMS)
    scored = profiles.selectExpr(
        "profile", "explode(states) AS (candidate, candidate_name)"
    )
    for term, (value_expr, state_code_expr) in _TERMS.items():
        weights = weights_by_term[term].selectExpr(
            "struct(fold, value, state_code) AS entry", f"weight AS {term}_weight"
        )
        join_key_expr = f"struct(profile.fold, string({value_expr}) AS value, string({state_code_expr}) AS state_code)"
        scored = scored.withColumn("entry", expr(join_key_expr)).join(
            weights, "entry", "left"
        )
    score_expr = " + ".join(f"coalesce({term}_weight, 0)" for term in _TERMS)
    return scored.groupBy("profile").agg(
        expr(f"min(struct(-({score_expr}), candidate)).candidate AS predicted_code")
    )
