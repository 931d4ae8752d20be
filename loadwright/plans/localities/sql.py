"""DuckDB SQL queries for the localities results."""

from loadwright.sources.sql import VALIDATED_CITY_RESPONSES, VALIDATED_STATE_RESPONSES


def _latest_responses_sql(
    table: str, partition_keys: str, condition: str = "true"
) -> str:
    return f"""
    FROM {table} WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY {partition_keys} ORDER BY fetched_at DESC, response_id DESC) = 1
    """


def _explode_states_sql(table: str) -> str:
    return f"""
    SELECT country, state_pos, entry ->> '$.name' AS state, entry ->> '$.state_code' AS state_code
    FROM (SELECT country, unnest(items) AS entry, generate_subscripts(items, 1)::INT AS state_pos
          FROM (SELECT *, doc -> '$.data.states[*]' AS items FROM {table} WHERE reason IS NULL))
    """


WITH_PLACES = f"""
WITH state_calls AS MATERIALIZED ({VALIDATED_STATE_RESPONSES}),
city_calls AS MATERIALIZED ({VALIDATED_CITY_RESPONSES}),
current_states AS ({_latest_responses_sql("state_calls", "country", "reason IS NULL")}),
current_cities AS ({_latest_responses_sql("city_calls", "country, state", "reason IS NULL")}),
last_states AS ({_latest_responses_sql("state_calls", "country")}),
last_cities AS ({_latest_responses_sql("city_calls", "country, state")}),
listed AS ({_explode_states_sql("current_states")}),
cities AS MATERIALIZED (
    SELECT country, state, state_pos, state_code, generate_subscripts(items, 1)::INT AS city_pos,
           unnest(items) AS city
    FROM listed JOIN (SELECT *, doc ->> '$.data[*]' AS items FROM current_cities)
    USING (country, state)
    WHERE state <> ''
)
"""

LATEST_RESPONSE_STATES = f"{WITH_PLACES} {_explode_states_sql('last_states')}"

NAMED_STATES = f"{WITH_PLACES} FROM listed WHERE state <> ''"

CITY_ROWS = f"{WITH_PLACES} FROM cities"

NULL_COUNTS = WITH_PLACES + " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count FROM cities"
    for name in ("city", "state", "state_code", "country")
)

DUPLICATE_CITIES = f"""
{WITH_PLACES}
SELECT country, city, state_code, count(*) AS row_count FROM cities
WHERE city IS NOT NULL AND state_code IS NOT NULL GROUP BY ALL HAVING row_count > 1
"""

NUMBERED_CITIES = f"""
{WITH_PLACES}
SELECT row_number() OVER (PARTITION BY country ORDER BY state_pos, city_pos) AS id,
       city, state, state_code, country
FROM cities
"""

LOADED_LOCALITIES = f"""
WITH numbered AS MATERIALIZED ({NUMBERED_CITIES})
SELECT country, id, city, state, state_code FROM numbered
WHERE country IN (
    SELECT country FROM numbered GROUP BY country
    HAVING count(*) = count(DISTINCT (city, state_code)) FILTER (city || state_code IS NOT NULL))
"""


def _loaded_in_run_sql(run_no: int, direction: str) -> str:
    """Build the load query using only the earliest (ASC) or latest (DESC) response per request."""
    order_by = f"ORDER BY fetched_at {direction}, response_id {direction}"
    return f"""
    WITH state_responses AS (
        FROM main.state_responses QUALIFY row_number() OVER (PARTITION BY country {order_by}) = 1
    ),
    city_responses AS (
        FROM main.city_responses QUALIFY row_number() OVER (PARTITION BY country, state {order_by}) = 1
    )
    SELECT *, {run_no} AS run_no FROM ({LOADED_LOCALITIES})
    """


REFRESHED_LOCALITIES = f"""
FROM (
    SELECT country, id, city, state, state_code, 0 AS run_no FROM localities
    UNION ALL FROM ({_loaded_in_run_sql(1, "ASC")})
    UNION ALL FROM ({_loaded_in_run_sql(2, "DESC")})
)
QUALIFY run_no = max(run_no) OVER (PARTITION BY country)
"""

MERGED_LOCALITIES = f"""
{WITH_PLACES},
incoming AS (
    FROM cities WHERE city IS NOT NULL AND state_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, state_code, city
                               ORDER BY state_pos, city_pos) = 1
)
SELECT id, city, coalesce(i.state, l.state) AS state, state_code, country,
       if(i.state IS NULL, 'unseen', 'matched') AS merge_result
FROM localities l LEFT JOIN incoming i USING (country, state_code, city)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM localities)
           + row_number() OVER (ORDER BY country, state_pos, city_pos),
       city, state, state_code, country, 'inserted'
FROM incoming ANTI JOIN localities USING (country, state_code, city)
"""

VIOLATIONS = f"""
{WITH_PLACES},
counted AS (SELECT country, state_code, city, count(*) AS n FROM cities GROUP BY ALL)
SELECT country, state_code, city, 'null_city' AS rule_name, n AS row_count
FROM counted WHERE city IS NULL
UNION ALL
SELECT country, state_code, city, 'null_state_code', n FROM counted WHERE state_code IS NULL
UNION ALL
SELECT country, state_code, city, 'repeated', n FROM counted
WHERE n > 1 AND city IS NOT NULL AND state_code IS NOT NULL
"""

LOOKUP_OUTCOMES = f"""
{WITH_PLACES},
looked_up AS (
    SELECT l.*,
           (SELECT count(*) FROM city_calls
            WHERE country = l.country AND state = l.state AND state <> '') AS calls,
           json_array_length(c.doc, '$.data')::BIGINT AS found
    FROM listed l LEFT JOIN current_cities c USING (country, state)
)
SELECT * EXCLUDE (found),
       CASE WHEN state IS NULL OR state = '' THEN 'skipped' WHEN calls = 0 THEN 'not_asked'
            WHEN found IS NULL THEN 'failed' WHEN found = 0 THEN 'empty' ELSE 'found' END AS outcome,
       if(outcome = 'found', found, 0) AS city_count
FROM looked_up
"""

PLACE_CALLS = f"""
{WITH_PLACES}
SELECT country, NULL::VARCHAR AS state, status, reason IS NULL AS is_good,
       if(is_good, coalesce(json_array_length(doc, '$.data.states'), 0), NULL)::BIGINT AS item_count
FROM last_states
UNION ALL
SELECT country, state, status, response_id IS NOT NULL AND reason IS NULL AS is_good,
       if(is_good, json_array_length(doc, '$.data'), NULL)::BIGINT
FROM (SELECT DISTINCT country, state FROM ({_explode_states_sql("last_states")}) WHERE state <> '')
LEFT JOIN last_cities USING (country, state)
"""

INCONSISTENT_USERS = """
SELECT id, city, state_code,
       CASE WHEN city IS NULL OR state_code IS NULL THEN 'incomplete'
            WHEN n IS NULL THEN 'unknown_city' ELSE 'wrong_state' END AS problem,
       coalesce(n, 0) AS candidate_states
FROM stored_users ANTI JOIN localities USING (city, state_code)
LEFT JOIN (SELECT city, count(*) AS n FROM localities GROUP BY city) USING (city)
"""

AMBIGUOUS_CITY_NAMES = """
SELECT city, count(DISTINCT state_code) AS state_count,
       list(DISTINCT state_code ORDER BY state_code) AS state_codes,
       (SELECT count(*) FROM stored_users WHERE city = l.city) AS user_count,
       (SELECT count(*) FROM stored_users u ANTI JOIN localities USING (city, state_code)
        WHERE u.city = l.city) AS stranded_count
FROM localities l GROUP BY city HAVING state_count > 1
"""

REPAIRED_STATES = """
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY city) AS n FROM localities)
SELECT u.id, u.city, coalesce(own.state, sole.state, u.state) AS state,
       coalesce(sole.state_code, u.state_code) AS state_code,
       CASE WHEN own.id IS NOT NULL THEN 'confirmed' WHEN sole.id IS NOT NULL THEN 'repaired'
            WHEN u.city IN (SELECT city FROM localities) THEN 'ambiguous'
            ELSE 'unknown' END AS verdict
FROM stored_users u
LEFT JOIN counted own ON own.city = u.city AND own.state_code = u.state_code
LEFT JOIN counted sole ON sole.city = u.city AND sole.n = 1
QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY own.state) = 1
"""

# DuckDB's levenshtein counts bytes, so non-ASCII pairs are re-encoded with one byte per code point.
SPELLING_SUGGESTIONS = """
WITH strangers AS (
    SELECT id, city, state_code, lower(trim(city, ' ')) AS word
    FROM stored_users ANTI JOIN localities USING (city) WHERE city <> ''
),
known AS (SELECT city, state_code, lower(trim(city, ' ')) AS name FROM localities),
distances AS MATERIALIZED (
    SELECT word, name,
           CASE WHEN strlen(word || name) = length(word || name) THEN levenshtein(word, name)
                WHEN levenshtein(word, name) > 8 THEN NULL
                ELSE levenshtein(
                    array_to_string([chr(instr(word || name, word[i + 1])::INT)
                                     FOR i IN range(length(word))], ''),
                    array_to_string([chr(instr(word || name, name[i + 1])::INT)
                                     FOR i IN range(length(name))], '')) END::INT AS distance
    FROM (SELECT DISTINCT word FROM strangers)
    JOIN (SELECT DISTINCT name FROM known) ON abs(length(word) - length(name)) <= 2
)
SELECT s.id, s.city, near.city AS suggested_city, distance
FROM strangers s
LEFT JOIN (FROM distances JOIN known USING (name) WHERE distance <= 2) near USING (word)
QUALIFY row_number() OVER (
    PARTITION BY s.id
    ORDER BY distance, near.state_code IS DISTINCT FROM s.state_code, near.city) = 1
"""

_EM_ITERATION_CTES = ",".join(f"""
    weights_{iteration} AS MATERIALIZED (
        SELECT state_code, settled_count, settled_count + coalesce(sum(part), 0) AS weight
        FROM weights_0 LEFT JOIN (
            SELECT state_code, weight / sum(weight) OVER (PARTITION BY id) AS part
            FROM loose JOIN weights_{iteration - 1} USING (state_code)) USING (state_code)
        GROUP BY state_code, settled_count
    )""" for iteration in range(1, 11))

STATE_SHARES = f"""
WITH loose AS MATERIALIZED (
    SELECT DISTINCT u.id, l.state_code
    FROM (FROM stored_users ANTI JOIN localities USING (city, state_code)) u
    JOIN localities l USING (city)
),
weights_0 AS MATERIALIZED (
    SELECT state_code, count(DISTINCT u.id) AS settled_count, 1::DOUBLE AS weight
    FROM localities LEFT JOIN stored_users u USING (city, state_code) GROUP BY state_code
), {_EM_ITERATION_CTES}
SELECT *, weight / nullif(sum(weight) OVER (), 0) AS share FROM weights_10
"""
