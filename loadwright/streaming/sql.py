"""Reference DuckDB SQL for the expected final output of each stream, computed over the full dataset."""

from loadwright.plans.indicators.sql import indicator_counts_sql
from loadwright.plans.localities.sql import WITH_PLACES
from loadwright.plans.payments import sql as payments
from loadwright.plans.users import sql as users

SINK_SUMMARIES = f"""
{payments.WITH_DROPS}
SELECT sink, drop_id, names AS column_names, record_count AS row_count,
       (SELECT sum(amount) FROM sound WHERE drop_id = s.drop_id) AS amount_sum
FROM sinks s
"""

ROUTED_PAYMENTS = f"""
{payments.WITH_DROPS} SELECT sink, {payments.FIELDS} FROM sound JOIN sinks USING (drop_id)
"""

LANDED_PAYMENTS = (
    f"{payments.WITH_DROPS} SELECT drop_id, arrived_at, {payments.FIELDS} FROM sound"
)

DISTINCT_PAYMENTS = f"""
SELECT DISTINCT {payments.FIELDS} FROM payment_history WHERE payment_id IS NOT NULL
UNION ALL
SELECT {payments.FIELDS} FROM payment_history WHERE payment_id IS NULL
"""

PAYMENT_TOTALS = """
SELECT paid_at::DATE AS paid_day, channel, count(*) AS row_count, sum(amount) AS amount_sum,
       count(*) FILTER (received_at::DATE - paid_at::DATE >= 2) AS late_count,
       max(received_at) AS last_received_at
FROM payment_history GROUP BY ALL
"""

CURRENT_USERS = f"""
{users.WITH_RECORDS} SELECT {users.FIELDS}, fetched_at, response_id, sightings FROM latest
"""

CURRENT_INDICATORS = indicator_counts_sql(CURRENT_USERS)

ASSEMBLED_LOCALITIES = f"""
{WITH_PLACES}
SELECT country, state, state_code, city, count(*) AS copies FROM cities
WHERE city IS NOT NULL AND state_code IS NOT NULL GROUP BY ALL
"""

MIGRATION_PROGRESS = """
SELECT s.name_education_type AS category, count(DISTINCT row_no) AS source_rows,
       count(*) - count(t.id) AS missing_rows, count(t.id) AS pair_count,
       count(t.id) FILTER ((s.amt_income_total = t.amt_income_total) IS NOT TRUE)
           AS income_mismatches,
       count(t.id) FILTER ((s.name_education_type = t.name_education_type) IS NOT TRUE)
           AS education_mismatches,
       count(t.id) FILTER ((s.days_birth = t.days_birth) IS NOT TRUE) AS birth_mismatches,
       count(t.id) FILTER (s.flag_work_phone IS NULL OR t.flag_work_phone IS NULL) AS phone_nulls
FROM (SELECT *, row_number() OVER () AS row_no FROM application_source) s
LEFT JOIN application_target t ON s.id = t.id
GROUP BY 1
"""
