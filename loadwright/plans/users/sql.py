"""DuckDB SQL equivalents of the users queries."""

from loadwright.plans.users.records import INTEGER_FIELDS, USER_FIELDS, USER_PATHS
from loadwright.sources.sql import (
    VALIDATED_CITY_RESPONSES,
    VALIDATED_STATE_RESPONSES,
    VALIDATED_USER_RESPONSES,
    json_integer,
)


def _field_sql(name: str) -> str:
    text_expr = f"(record ->> '$.{USER_PATHS[name]}')"
    return (
        f"{json_integer(text_expr) if name in INTEGER_FIELDS else text_expr} AS {name}"
    )


FIELDS = ", ".join(USER_FIELDS)
LATEST_FIRST = "ORDER BY fetched_at DESC, response_id DESC, record_pos DESC"
_TOTAL = json_integer("(doc ->> '$.total')")

WITH_RECORDS = f"""
WITH RECURSIVE assessed AS MATERIALIZED ({VALIDATED_USER_RESPONSES}),
nested AS (
    FROM (SELECT pull_id, fetched_at, response_id, unnest(items) AS record,
                 generate_subscripts(items, 1)::INT AS record_pos
          FROM (SELECT *, doc -> '$.users[*]' AS items FROM assessed WHERE reason IS NULL))
    WHERE json_type(record) = 'OBJECT'
),
records AS MATERIALIZED (
    SELECT pull_id, fetched_at, response_id, record_pos, {", ".join(map(_field_sql, USER_FIELDS))}
    FROM nested
),
snapshots AS (
    FROM records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pull_id, id {LATEST_FIRST}) = 1
),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS sightings FROM records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id {LATEST_FIRST}) = 1
),
repeats AS (
    SELECT pull_id, id, count(*) AS row_count FROM records WHERE id IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
)
"""

VALID_PAGES = f"""
SELECT response_id, pull_id, endpoint, page_skip, page_limit
FROM ({VALIDATED_USER_RESPONSES}) WHERE reason IS NULL
"""

RECORD_POSITIONS = f"{WITH_RECORDS} SELECT response_id, record_pos, id FROM records"

FLAT_RECORDS = f"{WITH_RECORDS} SELECT {FIELDS} FROM records"

RECORDS_WITH_LINEAGE = (
    f"{WITH_RECORDS} SELECT response_id, record_pos, pull_id, {FIELDS} FROM records"
)

DUPLICATE_IDS = f"{WITH_RECORDS} FROM repeats"

RECORDS_IF_UNIQUE_IDS = f"""
{WITH_RECORDS}, verdict AS (SELECT count(*) = count(DISTINCT id) FROM records)
SELECT {FIELDS} FROM records WHERE (FROM verdict)
UNION ALL
FROM stored_users WHERE NOT (FROM verdict)
"""

STORED_USERS = "SELECT * FROM stored_users"

FIRST_USERS = "SELECT * FROM stored_users ORDER BY id LIMIT 3"

LOADED_USERS = f"""
{WITH_RECORDS}
SELECT coalesce(id, coalesce(max(id) OVER (), 0)
                    + row_number() OVER (PARTITION BY id ORDER BY response_id, record_pos)) AS id,
       {", ".join(USER_FIELDS[1:])}
FROM records
WHERE pull_id = (SELECT max(pull_id) FROM assessed
                 WHERE reason IS NULL AND pull_id NOT IN (SELECT pull_id FROM repeats))
"""

PULL_AUDIT = f"""
{WITH_RECORDS},
pulls AS (
    SELECT pull_id, count(*) AS response_count, count(*) FILTER (reason IS NULL) AS good_count,
           (SELECT count(*) FROM records WHERE pull_id = j.pull_id) AS record_count,
           (SELECT count(*) FROM records WHERE pull_id = j.pull_id AND id IS NULL) AS without_id,
           (SELECT count(*) FROM repeats WHERE pull_id = j.pull_id) AS repeated_ids
    FROM assessed j GROUP BY pull_id
),
outcomes AS (
    SELECT *, CASE WHEN good_count = 0 THEN 'no_data' WHEN repeated_ids > 0 THEN 'rejected'
                   ELSE 'loaded' END AS outcome
    FROM pulls
)
SELECT *, coalesce((SELECT arg_max(record_count, pull_id) FROM outcomes
                    WHERE outcome = 'loaded' AND pull_id <= o.pull_id), 0) AS table_rows
FROM outcomes o
"""

UPSERTED_USERS = f"""
{WITH_RECORDS}, incoming AS (SELECT {FIELDS} FROM latest)
SELECT n.*, CASE WHEN o.id IS NULL THEN 'inserted' WHEN n IS DISTINCT FROM o THEN 'updated'
                 ELSE 'unchanged' END AS merge_result
FROM incoming n LEFT JOIN stored_users o ON n.id = o.id
UNION ALL
SELECT *, 'unseen' FROM stored_users ANTI JOIN incoming USING (id)
"""

_CHANGED_FIELDS = " || ".join(
    f"if(n.{name} IS DISTINCT FROM o.{name}, ['{name}'], [])" for name in USER_FIELDS
)

PULL_DIFFERENCES = f"""
{WITH_RECORDS},
steps AS (
    SELECT pull_id AS later, lag(pull_id) OVER (ORDER BY pull_id) AS earlier
    FROM (SELECT DISTINCT pull_id FROM assessed WHERE reason IS NULL) QUALIFY earlier IS NOT NULL
)
SELECT later AS pull_id, coalesce(n.id, o.id) AS id, earlier AS previous_pull_id,
       CASE WHEN o.pull_id IS NULL THEN 'added' WHEN n.pull_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       if(change_kind = 'changed', list_sort({_CHANGED_FIELDS}), []) AS changed_fields
FROM (FROM snapshots JOIN steps ON pull_id = later) n
FULL JOIN (FROM snapshots JOIN steps ON pull_id = earlier) o USING (later, earlier, id)
WHERE change_kind <> 'changed' OR len(changed_fields) > 0
"""

USER_VERSIONS = f"""
{WITH_RECORDS},
starts AS (
    FROM snapshots
    QUALIFY row({FIELDS}) IS DISTINCT FROM lag(row({FIELDS})) OVER (PARTITION BY id ORDER BY pull_id)
)
SELECT {FIELDS}, pull_id AS from_pull,
       lead(pull_id) OVER (PARTITION BY id ORDER BY pull_id) AS to_pull
FROM starts
"""

REJECTED_RESPONSES = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, response_id, status, reason FROM ({validated_sql}) WHERE reason IS NOT NULL"
    for feed, validated_sql in (
        ("users", VALIDATED_USER_RESPONSES),
        ("states", VALIDATED_STATE_RESPONSES),
        ("cities", VALIDATED_CITY_RESPONSES),
    )
)

ENVELOPE_SUMMARIES = f"""
{WITH_RECORDS}
SELECT response_id, j.pull_id, coalesce({_TOTAL}, 0) AS declared_total,
       coalesce(delivered, 0) AS record_count, id AS first_id, username AS first_username
FROM assessed j
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY response_id) AS delivered FROM records
           QUALIFY record_pos = min(record_pos) OVER (PARTITION BY response_id)) USING (response_id)
WHERE reason IS NULL
"""

KEY_VIOLATIONS = f"""
{WITH_RECORDS}
SELECT pull_id, id, count(*) AS copies, count(DISTINCT row({FIELDS})) AS versions,
       min(response_id) AS first_response_id, max(response_id) AS last_response_id
FROM records WHERE id IS NOT NULL GROUP BY ALL HAVING copies > 1
"""

FIELD_DRIFT = f"""
{WITH_RECORDS},
walk(pull_id, response_id, record_pos, json_path, member) AS (
    SELECT pull_id, response_id, record_pos, NULL::VARCHAR, record FROM nested
    UNION ALL
    SELECT pull_id, response_id, record_pos, concat_ws('.', json_path, name),
           member -> ('/' || replace(replace(name, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(member)) AS name FROM walk WHERE json_type(member) = 'OBJECT')
),
counted AS (
    SELECT pull_id, json_path,
           CASE WHEN json_type(member) = 'VARCHAR' THEN 'string'
                WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(json_type(member)) END AS json_type,
           count(DISTINCT (response_id, record_pos)) AS record_count
    FROM walk WHERE json_path IS NOT NULL GROUP BY ALL
)
SELECT *, record_count / (SELECT count(*) FROM records WHERE pull_id = c.pull_id) AS share,
       pull_id = min(pull_id) OVER (PARTITION BY json_path, json_type) AS is_new
FROM counted c
"""

PENDING_PAGES = f"""
WITH assessed AS MATERIALIZED ({VALIDATED_USER_RESPONSES}),
needed AS (
    SELECT pull_id, endpoint, unnest(range(0, size, page_limit)) AS page_skip, page_limit
    FROM (SELECT pull_id, endpoint, greatest(max(page_limit), 1) AS page_limit,
                 greatest(max({_TOTAL}) FILTER (reason IS NULL), 1) AS size
          FROM assessed GROUP BY ALL)
)
SELECT n.*, count(j.response_id) AS failed_calls
FROM needed n LEFT JOIN assessed j USING (pull_id, endpoint, page_skip)
GROUP BY ALL HAVING count(j.response_id) = count(j.reason)
"""

CRAWLED_CALLS = f"""
WITH answers AS MATERIALIZED (
    SELECT pull_id, endpoint, page_skip, page_limit, status, reason IS NULL AS is_good, {_TOTAL} AS total,
           len(list_filter(json_type(doc, '$.users[*]'), lambda kind: kind = 'OBJECT')) AS records,
           row_number() OVER (PARTITION BY pull_id, endpoint, page_skip ORDER BY fetched_at, response_id) turn
    FROM ({VALIDATED_USER_RESPONSES})
),
first_good AS (
    SELECT pull_id, endpoint, page_skip, min(turn) AS good_turn, arg_min_null(total, turn) AS total
    FROM answers WHERE is_good GROUP BY ALL
),
pages AS (
    SELECT pull_id, endpoint, unnest(range(0, greatest(total, 1), page_size)) AS page_skip,
           good_turn AS opened_in
    FROM (SELECT pull_id, endpoint, greatest(max(page_limit), 1) AS page_size FROM answers GROUP BY ALL)
    LEFT JOIN (FROM first_good WHERE page_skip = 0) USING (pull_id, endpoint)
),
calls AS (
    SELECT pull_id, endpoint, pages.page_skip, if(pages.page_skip = 0, 1, opened_in) AS first_run,
           unnest(generate_series(1, coalesce(good_turn, 4))) AS turn
    FROM pages LEFT JOIN first_good USING (pull_id, endpoint, page_skip)
)
SELECT (first_run + turn - 1)::INT AS run_no, pull_id, endpoint, calls.page_skip, status,
       coalesce(is_good, false) AS is_good, if(is_good, records, NULL) AS record_count
FROM calls LEFT JOIN answers USING (pull_id, endpoint, page_skip, turn) WHERE run_no <= 4
"""

_RECORDED_CALLS = """
SELECT *, endpoint || '?limit=' || page_limit || '&skip=' || page_skip AS url,
       row_number() OVER (PARTITION BY pull_id, endpoint, page_skip, page_limit
                          ORDER BY fetched_at, response_id) AS turn
FROM user_responses
"""

FIRST_RESPONSES = f"""
SELECT pull_id, url, status, if(status IS NULL, NULL, body) AS body
FROM ({_RECORDED_CALLS}) WHERE turn = 1
"""

RESPONSES_AFTER_RETRIES = f"""
WITH recorded AS ({_RECORDED_CALLS}),
requests AS (
    SELECT pull_id, endpoint, page_skip, page_limit, url,
           least(min(turn) FILTER (status = 200), 4) AS turn
    FROM recorded GROUP BY ALL
)
SELECT pull_id, endpoint, page_skip, page_limit, url, turn::INT AS calls, status,
       if(status = 200, body, NULL) AS body
FROM requests LEFT JOIN recorded USING (pull_id, endpoint, page_skip, page_limit, url, turn)
"""

COLUMN_PROFILE = "\nUNION ALL\n".join(f"""
    SELECT '{name}' AS column_name, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count,
           coalesce(sum(n) FILTER (trim(v, ' ') = ''), 0)::BIGINT AS blank_count,
           count(v) AS distinct_count, count(DISTINCT lower(trim(v, ' '))) AS folded_count,
           max(length(v))::INT AS max_length,
           first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
           coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
    FROM (SELECT {name}::VARCHAR AS v, count(*) AS n FROM stored_users GROUP BY 1)
    """ for name in USER_FIELDS)

IDENTITY_CLUSTERS = """
WITH RECURSIVE ties AS (
    SELECT id, min(id) OVER (PARTITION BY kind, link) AS other
    FROM (SELECT id, 'email' AS kind, lower(trim(email, ' ')) AS link FROM stored_users
          UNION ALL
          SELECT id, 'username', lower(trim(username, ' ')) FROM stored_users)
    WHERE link <> ''
),
edges AS MATERIALIZED (FROM ties UNION SELECT other, id FROM ties),
reach(id, origin) AS (
    SELECT id, id FROM stored_users
    UNION
    SELECT other, origin FROM reach JOIN edges USING (id) WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT id, min(origin) AS cluster_id FROM reach GROUP BY id)
"""
