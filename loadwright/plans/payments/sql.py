"""DuckDB reference queries that compute the payments results directly from the recorded lines."""

_CSV_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",\r\n]*'
_WHITE_SPACE = r"\s\pZ\x{0b}\x{85}"


def _is_valid_csv_sql(line: str) -> str:
    return f"regexp_full_match({line} || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)+')"


def _split_csv_sql(line: str) -> str:
    return f"""[if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all({line} || ',', '({_CSV_FIELD_PATTERN}),', 1)]"""


def _field_text_sql(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _cast_field_sql(name: str, pattern: str, sql_type: str) -> str:
    text_expr = _field_text_sql(name)
    return f"if(regexp_full_match({text_expr}, '{pattern}'), try_cast({text_expr} AS {sql_type}), NULL) AS {name}"


FIELDS = "payment_id, customer_id, amount, channel, paid_at, note"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

WITH_DROPS = f"""
WITH headers AS (
    SELECT drop_id, arrived_at, isodow(arrived_at) <= 5 AS on_weekday,
           'pagamentos_d-1_' || strftime(arrived_at, '%Y%m%d_%H%M%S') || '.csv' AS archive_name,
           [lower(regexp_replace(name, '^[{_WHITE_SPACE}]+|[{_WHITE_SPACE}]+$', '', 'g'))
            FOR name IN {_split_csv_sql("header")}] AS names,
           coalesce({_is_valid_csv_sql("header")}, false) AS is_well_quoted
    FROM payment_drops WHERE file_name = 'pagamentos_d-1.csv'
),
expected AS MATERIALIZED (
    SELECT *, is_well_quoted AND list_unique(names) = len(names)
              AND NOT list_contains(names, '') AS is_usable
    FROM headers
),
split AS (
    SELECT *, [if(v IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), NULL, v)
               FOR v IN {_split_csv_sql("line")}] AS fields
    FROM payment_lines JOIN expected USING (drop_id)
    WHERE regexp_matches(line, '[^{_WHITE_SPACE}]')
),
records AS MATERIALIZED (
    SELECT *,
           CASE WHEN NOT is_usable THEN 'bad_header' WHEN NOT {_is_valid_csv_sql("line")} THEN 'bad_quoting'
                WHEN len(fields) > len(names) THEN 'too_many_fields' END AS flaw,
           {_cast_field_sql("payment_id", "-?[0-9]{1,18}", "BIGINT")},
           {_cast_field_sql("customer_id", "-?[0-9]{1,18}", "BIGINT")},
           {_cast_field_sql("amount", "-?[0-9]+([.][0-9]+)?", "DOUBLE")},
           {_field_text_sql("channel")} AS channel,
           {_cast_field_sql("paid_at", _TIMESTAMP_PATTERN, "TIMESTAMP")},
           {_field_text_sql("note")} AS note
    FROM split
),
files AS MATERIALIZED (
    SELECT *, (SELECT count(*) FROM records WHERE drop_id = e.drop_id) AS record_count,
           is_usable AND drop_id NOT IN (SELECT drop_id FROM records WHERE flaw NOTNULL) AS is_sound
    FROM expected e
),
sound AS (FROM records WHERE drop_id IN (SELECT drop_id FROM files WHERE is_sound)),
sinks AS (
    SELECT *, if(on_weekday, 'table', archive_name) AS sink
    FROM files WHERE is_sound AND record_count > 0
    QUALIFY row_number() OVER (PARTITION BY sink ORDER BY arrived_at DESC, drop_id DESC) = 1
)
"""

INTAKE_RUNS = f"""
{WITH_DROPS},
runs AS (
    SELECT drop_id, d.arrived_at, archive_name, if(is_sound, record_count, NULL) AS rows_read,
           CASE WHEN is_sound IS NULL THEN 'ignored' WHEN NOT is_sound THEN 'failed'
                WHEN record_count = 0 THEN 'empty' WHEN on_weekday THEN 'table'
                ELSE 'archive' END AS outcome
    FROM payment_drops d LEFT JOIN files USING (drop_id)
)
SELECT drop_id, outcome, rows_read,
       coalesce(last_value(if(outcome = 'table', rows_read, NULL) IGNORE NULLS)
                OVER (ORDER BY arrived_at, drop_id), 0) AS table_rows,
       if(outcome = 'archive', archive_name, NULL) AS archive_name
FROM runs
"""

TABLE_CONTENT = f"{WITH_DROPS} SELECT {FIELDS} FROM sound JOIN sinks USING (drop_id) WHERE sink = 'table'"

ARCHIVE_CONTENT = f"""
{WITH_DROPS}
SELECT sink AS archive_name, {FIELDS} FROM sound JOIN sinks USING (drop_id) WHERE sink <> 'table'
"""

_HAS_TYPE_MISMATCH = " OR ".join(
    f"{name} IS NULL AND {_field_text_sql(name)} IS NOT NULL"
    for name in ("payment_id", "customer_id", "amount", "paid_at")
)

RECORD_VERDICTS = f"""
{WITH_DROPS}
SELECT line_id, drop_id, row_number() OVER (PARTITION BY drop_id ORDER BY line_id) AS record_no,
       coalesce(flaw, if({_HAS_TYPE_MISMATCH}, 'bad_value', 'ok')) AS verdict,
       {", ".join(f"if(flaw IS NULL, {name}, NULL) AS {name}" for name in FIELDS.split(", "))}
FROM records
"""

MERGED_PAYMENTS = f"""
{WITH_DROPS},
sent AS (
    SELECT {FIELDS}, arrived_at AS received_at FROM sound WHERE payment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payment_id
                               ORDER BY arrived_at DESC, drop_id DESC, line_id DESC) = 1
),
kept AS (
    FROM payment_history WHERE payment_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY payment_id
        ORDER BY received_at DESC, amount DESC, customer_id DESC, paid_at DESC, channel DESC,
                 note DESC) = 1
)
SELECT *, if(payment_id IN (SELECT payment_id FROM kept), 'updated', 'inserted') AS origin FROM sent
UNION ALL
SELECT *, 'history' FROM kept ANTI JOIN sent USING (payment_id)
"""

WEEKEND_ONLY_PAYMENTS = f"""
{WITH_DROPS}
SELECT {FIELDS}, drop_id, count(*) OVER (PARTITION BY payment_id) AS copies
FROM sound ANTI JOIN (FROM sound WHERE on_weekday) USING (payment_id)
WHERE payment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payment_id
                           ORDER BY arrived_at DESC, drop_id DESC, line_id DESC) = 1
"""

_ROUTE = "if(isodow(received_at) <= 5, 'table', 'archive') AS route"

ROUTED_DAYS = f"""
SELECT received_at::DATE AS received_day, {_ROUTE}, count(*) AS row_count,
       count(DISTINCT payment_id) AS payment_count, sum(amount) AS amount_sum
FROM payment_history GROUP BY ALL
"""

PAYMENTS_BY_STATE = """
SELECT id IS NOT NULL AS known_user, state, count(*) AS row_count,
       count(DISTINCT customer_id) AS payer_count, sum(amount) AS amount_sum,
       count(*) / (SELECT count(*) FROM payment_history) AS share
FROM payment_history LEFT JOIN stored_users ON id = customer_id GROUP BY 1, 2
"""

SCHEMA_DRIFT = f"""
{WITH_DROPS},
turns AS (
    SELECT drop_id, row_number() OVER (ORDER BY arrived_at, drop_id) AS turn
    FROM files WHERE is_sound AND record_count > 0
),
cells AS (
    SELECT turn, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_pos,
           unnest(fields) AS v
    FROM sound JOIN turns USING (drop_id)
),
typed AS MATERIALIZED (
    SELECT turn, column_name, column_pos, count(*) - count(v) AS null_count,
           CASE WHEN count(v) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(v, '-?[0-9]{{1,18}}')) THEN 'integer'
                WHEN bool_and(regexp_full_match(v, '-?[0-9]+([.][0-9]+)?')) THEN 'float'
                ELSE 'text' END AS inferred_type
    FROM cells GROUP BY 1, 2, 3
)
SELECT drop_id, column_name, column_pos, null_count, inferred_type,
       CASE WHEN earlier IS NULL THEN 'added' WHEN inferred_type IS NULL THEN 'removed'
            WHEN earlier = inferred_type THEN 'same' ELSE 'retyped' END AS drift
FROM typed
FULL JOIN (SELECT turn + 1 AS turn, column_name, inferred_type AS earlier FROM typed)
USING (turn, column_name)
JOIN turns USING (turn)
"""

DUPLICATE_DROPS = f"""
{WITH_DROPS},
contents AS (
    SELECT drop_id, arrived_at, count(*) AS record_count, list(line ORDER BY line) AS content,
           count(*) FILTER (turn > 1) AS seen_before
    FROM (SELECT *, dense_rank() OVER (PARTITION BY line ORDER BY arrived_at, drop_id) AS turn
          FROM records)
    GROUP BY ALL
)
SELECT drop_id, record_count, seen_before,
       first_value(drop_id) OVER (PARTITION BY content ORDER BY arrived_at, drop_id) AS first_drop_id
FROM contents
"""

ARRIVAL_CALENDAR = f"""
{WITH_DROPS},
days AS (
    SELECT unnest(generate_series(min(arrived_at)::DATE, max(arrived_at)::DATE,
                                  INTERVAL 1 DAY))::DATE AS calendar_day
    FROM files
),
counted AS (
    SELECT calendar_day, isodow(calendar_day) <= 5 AS is_business_day,
           (SELECT count(*) FROM files WHERE arrived_at::DATE = calendar_day) AS drop_count,
           (SELECT count(*) FROM files
            WHERE arrived_at::DATE = calendar_day AND is_sound) AS sound_count,
           (SELECT count(*) FROM sound WHERE arrived_at::DATE = calendar_day) AS record_count,
           (SELECT count(*) FROM sound
            WHERE arrived_at::DATE = calendar_day AND paid_at < calendar_day - 1) AS late_count
    FROM days
)
SELECT *, (calendar_day - (SELECT max(calendar_day) FROM counted
                           WHERE is_business_day AND record_count > 0
                             AND calendar_day <= c.calendar_day))::INT AS table_age_days
FROM counted c
"""

VALID_FILE_FIELDS = f"""
{WITH_DROPS},
ranks AS (
    SELECT drop_id, place,
           max(CASE WHEN fields[place] IS NULL THEN 1
                    WHEN regexp_full_match(fields[place], '-?[0-9]{{1,18}}') THEN 2
                    WHEN regexp_full_match(fields[place], '-?[0-9]+([.][0-9]+)?') THEN 3
                    ELSE 4 END) AS widest
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM sound) GROUP BY ALL
),
types AS (
    SELECT drop_id, list(['empty', 'integer', 'float', 'text'][widest] ORDER BY place) AS column_types
    FROM ranks GROUP BY ALL
)
SELECT drop_id, names AS column_names, column_types, fields FROM sound JOIN types USING (drop_id)
"""

POLLED_VERSIONS = f"""
{WITH_DROPS},
polled AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, arrived_at - INTERVAL 1 MICROSECOND) + INTERVAL 5 MINUTE AS poll_at
    FROM files
),
judged AS (
    SELECT *,
           CASE WHEN row_number() OVER (PARTITION BY poll_at ORDER BY arrived_at DESC, drop_id DESC) > 1
                THEN 'overwritten' WHEN NOT is_sound THEN 'failed' WHEN record_count = 0 THEN 'empty'
                WHEN isodow(poll_at) <= 5 THEN 'table' ELSE 'archive' END AS outcome
    FROM polled
)
SELECT drop_id, poll_at, outcome,
       if(outcome = 'archive', strftime(poll_at, 'pagamentos_d-1_%Y%m%d_%H%M%S.csv'), NULL) AS archive_name,
       if(outcome IN ('table', 'archive'), record_count, NULL) AS row_count,
       if(outcome IN ('table', 'archive'), names, NULL) AS column_names
FROM judged
"""

VALID_FILE_PAYMENTS = (
    f"{WITH_DROPS} SELECT arrived_at, drop_id, line_id, {FIELDS} FROM sound"
)

HEADER_LAYOUTS = f"""
{WITH_DROPS}
SELECT names AS column_names, count(*) AS drop_count, sum(record_count)::BIGINT AS record_count
FROM files WHERE is_usable GROUP BY names
"""

LAST_WEEKDAY_FILE_OR_HISTORY = f"""
{WITH_DROPS},
batch AS (
    SELECT {FIELDS} FROM sound
    WHERE drop_id = (SELECT drop_id FROM files WHERE on_weekday
                     ORDER BY arrived_at DESC, drop_id DESC LIMIT 1)
)
FROM batch UNION ALL SELECT {FIELDS} FROM payment_history WHERE NOT EXISTS (FROM batch)
"""

BUSINESS_DAYS = """
SELECT DISTINCT received_at::DATE AS received_day, isodow(received_at) <= 5 AS is_business_day
FROM payment_history
"""

ROUTED_RECEIPTS = f"SELECT payment_id, received_at, {_ROUTE} FROM payment_history"

ARCHIVE_NAMES = """
SELECT payment_id, strftime(received_at, 'pagamentos_d-1_%Y%m%d_%H%M%S.csv') AS archive_name
FROM payment_history
"""

HISTORY = "SELECT * FROM payment_history"

HISTORY_COUNTS = (
    "SELECT count(*) AS rows_read, count(*) AS rows_stored FROM payment_history"
)
