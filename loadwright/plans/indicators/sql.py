"""DuckDB SQL equivalents of the indicator queries, using one scan per indicator."""

from loadwright.plans.users.sql import LOADED_USERS, WITH_RECORDS

# Each indicator's kind and published label, plus the predicate for conditional indicators.
_CONDITIONS = (
    ("over_40", "Maior 40 anos (Geral)", "age > 40"),
    ("mastercard", "Sao clientes mastercard", "card_type = 'Mastercard'"),
    ("not_usd", "Cartao em moeda diferente de USD", "currency <> 'USD'"),
    ("harvard", "Estudaram em Havard", "university = 'Harvard University'"),
)
_GROUP_LABEL_PREFIXES = (("state", "Moram em "), ("university", "Trabalha em "))


def _indicators_sql(users_sql: str) -> str:
    branches = [
        f"SELECT '{kind}', NULL::VARCHAR, '{label}', count(*) FILTER ({predicate}) FROM users"
        for kind, label, predicate in _CONDITIONS
    ] + [
        f"SELECT '{name}', {name}, '{prefix}' || {name}, count(*) FROM users GROUP BY {name}"
        for name, prefix in _GROUP_LABEL_PREFIXES
    ]
    return f"""(
    WITH users AS MATERIALIZED ({users_sql}),
    counts(kind, group_value, indicator, user_count) AS ({" UNION ALL ".join(branches)})
    SELECT *, user_count / nullif((SELECT count(*) FROM users), 0) AS share FROM counts
    )"""


def indicator_counts_sql(users_sql: str) -> str:
    return (
        f"SELECT kind, group_value, user_count, share FROM {_indicators_sql(users_sql)}"
    )


_STORED_USER_INDICATORS = _indicators_sql("FROM stored_users")

LABELLED_INDICATORS = (
    f"SELECT kind, group_value, indicator, share FROM {_STORED_USER_INDICATORS}"
)

LOADED_INDICATORS = indicator_counts_sql(LOADED_USERS)

ALL_SHARES = f"SELECT indicator, share FROM {_STORED_USER_INDICATORS}"
SHARE_OVER_40 = f"{ALL_SHARES} WHERE kind = 'over_40'"
SHARE_MASTERCARD = f"{ALL_SHARES} WHERE kind = 'mastercard'"
SHARE_NOT_USD = f"{ALL_SHARES} WHERE kind = 'not_usd'"
SHARE_HARVARD = f"{ALL_SHARES} WHERE kind = 'harvard'"
STATE_SHARES = f"{ALL_SHARES} WHERE kind = 'state'"
UNIVERSITY_SHARES = f"{ALL_SHARES} WHERE kind = 'university'"

POPULATION = "SELECT count(id) AS total FROM stored_users"

STATES_WITH_TOTAL = f"""
SELECT state, count(id) AS user_count, ({POPULATION}) AS total FROM stored_users GROUP BY state
"""

USER_FLAGS = f"""
SELECT id, {", ".join(f"CASE WHEN {predicate} THEN 1 ELSE 0 END AS {kind}" for kind, _, predicate in _CONDITIONS)}
FROM stored_users
"""

USER_LABELS = f"""
SELECT id, {", ".join(f"'{prefix}' || {name} AS {name}_label" for name, prefix in _GROUP_LABEL_PREFIXES)}
FROM stored_users
"""

_PULL_BRANCHES = " UNION ALL ".join(
    [
        f"SELECT pull_id, '{kind}', NULL::VARCHAR, count(*) FILTER ({predicate}) FROM snapshots GROUP BY 1"
        for kind, _, predicate in _CONDITIONS
    ]
    + [
        f"SELECT pull_id, '{name}', {name}, count(*) FROM snapshots GROUP BY ALL"
        for name, _ in _GROUP_LABEL_PREFIXES
    ]
)

SHARES_BY_PULL = f"""
{WITH_RECORDS},
pulls AS (
    SELECT pull_id, count(*) AS users, lag(pull_id) OVER (ORDER BY pull_id) AS earlier
    FROM snapshots GROUP BY pull_id
),
counts(pull_id, kind, group_value, n) AS ({_PULL_BRANCHES}),
shares AS (SELECT *, n / users AS share FROM counts JOIN pulls USING (pull_id))
SELECT s.pull_id, s.kind, s.group_value, s.share,
       if(s.earlier IS NULL, NULL, coalesce(p.share, 0)) AS previous_share
FROM shares s LEFT JOIN shares p
  ON p.pull_id = s.earlier AND p.kind = s.kind AND p.group_value IS NOT DISTINCT FROM s.group_value
"""

SHARES_BY_SEGMENT = "\nUNION ALL\n".join(
    f"""
    SELECT '{grain}' AS grain, {state}::VARCHAR AS state, {university}::VARCHAR AS university,
           count(*) AS user_count, count(*) / ({POPULATION}) AS population_share,
           {", ".join(f"count(*) FILTER (u.{predicate}) / count(*) AS {kind}" for kind, _, predicate in _CONDITIONS)}
    FROM stored_users u GROUP BY 1, 2, 3
    """
    for grain, state, university in (
        ("all", "NULL", "NULL"),
        ("state", "state", "NULL"),
        ("university", "NULL", "university"),
        ("state_university", "state", "university"),
    )
)
