"""DuckDB reference queries for the migration jobs, using plain joins that produce every row pair."""

from collections.abc import Iterable

from loadwright.plans.migration.columns import (
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    UNCHANGED_COLUMNS,
    VALUE_COLUMNS,
)


def _union_per_column(columns: Iterable[str], query_template: str) -> str:
    return "\nUNION ALL\n".join(
        query_template.replace("$column", column) for column in columns
    )


_INNER_JOIN = "application_source s JOIN application_target t ON s.id = t.id"
_LEFT_JOIN = "application_source s LEFT JOIN application_target t ON s.id = t.id"
_ANTI_JOIN = "application_source s ANTI JOIN application_target t ON s.id = t.id"
_PAIRED_COLUMNS = ", ".join(
    f"{side[0]}.{column} AS {side}_{column}"
    for side in ("source", "target")
    for column in (
        "amt_income_total",
        "name_education_type",
        "days_birth",
        "flag_work_phone",
    )
)
_INCOME_RATIO = "t.amt_income_total / nullif(s.amt_income_total, 0)"
# Limit the ratio to a double's 15 significant digits, then round it as a decimal.
_SCALE_FACTOR = f"coalesce(round(try_cast(printf('%.15g', {_INCOME_RATIO}) AS DECIMAL(30, 22)), 6)::DOUBLE, {_INCOME_RATIO})"
_EDUCATION_MISMATCH = "(s.name_education_type = t.name_education_type) IS NOT TRUE"

SOURCE_TARGET_UNION = """
SELECT 'source' AS side, * FROM application_source
UNION ALL
SELECT 'target', * FROM application_target
"""

ALIGNED_ROWS = (
    f"SELECT s.id, {_PAIRED_COLUMNS}, t.id IS NOT NULL AS is_paired FROM {_LEFT_JOIN}"
)

MATCHED_ROWS = f"SELECT s.id, {_PAIRED_COLUMNS} FROM {_INNER_JOIN}"

MISSING_ROWS = f"SELECT s.* FROM {_ANTI_JOIN}"

MISSING_COUNT = f"SELECT count(*) AS missing_rows FROM {_ANTI_JOIN}"

BIRTH_MISMATCHES = f"""
SELECT s.id, s.days_birth AS source_days_birth, t.days_birth AS target_days_birth,
       t.id IS NOT NULL AS is_paired, count(*) AS pair_count
FROM {_LEFT_JOIN}
WHERE (s.days_birth = t.days_birth) IS NOT TRUE
GROUP BY ALL
"""

TARGET_CATEGORIES = (
    "SELECT DISTINCT name_education_type, name_income_type FROM application_target"
)

RATIOS_AND_RESIDUALS = f"""
SELECT s.id, t.amt_income_total / nullif(s.amt_income_total, 0) AS income_ratio,
       s.days_birth + t.days_birth AS birth_residual, count(*) AS pair_count
FROM {_INNER_JOIN}
GROUP BY s.id, s.amt_income_total, t.amt_income_total, s.days_birth, t.days_birth
"""

CATEGORY_MISMATCHES = f"""
SELECT DISTINCT s.name_education_type AS category FROM {_LEFT_JOIN} WHERE {_EDUCATION_MISMATCH}
"""

NULL_COUNT = f"""
SELECT sum((s.flag_work_phone IS NULL OR t.flag_work_phone IS NULL)::INT)::BIGINT AS null_count
FROM {_LEFT_JOIN}
"""

SIGN_RESIDUAL = f"""
SELECT sum(s.days_birth + t.days_birth)::BIGINT AS residual_sum, count(*) AS pair_count
FROM {_INNER_JOIN} WHERE s.days_birth <> t.days_birth
"""

REPORT = f"""
SELECT 'missing' AS check_name, NULL::VARCHAR AS category, NULL::DOUBLE AS factor,
       missing_rows AS figure, missing_rows || ' source rows are not in the target' AS finding,
       'Upload the missing rows again.' AS advice
FROM ({MISSING_COUNT})
UNION ALL
SELECT 'income_factor', NULL, factor, NULL,
       coalesce(
           'amt_income_total is multiplied by ' || rtrim(rtrim(printf('%.6f', factor), '0'), '.'),
           'amt_income_total has pairs without a factor, for a null or a zero source'),
       'Find the step that scaled the values, and divide by its factor.'
FROM (SELECT DISTINCT {_SCALE_FACTOR} AS factor FROM {_INNER_JOIN})
UNION ALL
SELECT 'education', category, NULL, NULL,
       'name_education_type ' || coalesce('"' || category || '"', 'null')
           || ' is missing or not confirmed in the target',
       'Upload the missing rows first, then correct the values that still differ.'
FROM ({CATEGORY_MISMATCHES})
UNION ALL
SELECT 'birth_sign', NULL, NULL, residual,
       coalesce('days_birth leaves a residual of ' || residual || ' with its sign turned back',
                'days_birth differs nowhere'),
       'Turn the sign back; a residual other than 0 points to further changes.'
FROM ({SIGN_RESIDUAL}) AS totals(residual)
UNION ALL
SELECT 'work_phone', NULL, NULL, null_count,
       coalesce('flag_work_phone is null on one side or both in ' || null_count || ' cases',
                'flag_work_phone has no rows to check'),
       'Check the conversion from integer to float, and refill the flags.'
FROM ({NULL_COUNT})
"""

IRREGULAR_KEYS = f"""
WITH versions AS (SELECT *, count(*) AS copies FROM ({SOURCE_TARGET_UNION}) GROUP BY ALL),
census AS (
    SELECT id,
           coalesce(sum(copies) FILTER (side = 'source'), 0)::BIGINT AS source_rows,
           coalesce(sum(copies) FILTER (side = 'target'), 0)::BIGINT AS target_rows,
           count(*) FILTER (side = 'source') AS source_versions,
           count(*) FILTER (side = 'target') AS target_versions
    FROM versions GROUP BY id
)
SELECT *, if(id IS NULL, 0, source_rows * target_rows) AS pair_count,
       CASE WHEN id IS NULL THEN 'null_id' WHEN target_rows = 0 THEN 'source_only'
            WHEN source_rows = 0 THEN 'target_only' ELSE 'repeated' END AS key_status
FROM census WHERE id IS NULL OR source_rows <> 1 OR target_rows <> 1
"""

MISSING_RANGES = """
WITH ids AS (
    SELECT id, count(*) AS copies,
           NOT EXISTS (FROM application_target t WHERE t.id = s.id) AS is_lost
    FROM application_source s WHERE id IS NOT NULL GROUP BY id
),
runs AS (
    SELECT *, row_number() OVER (ORDER BY id)
              - row_number() OVER (PARTITION BY is_lost ORDER BY id) AS run
    FROM ids
)
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS id_count,
       sum(copies)::BIGINT AS row_count
FROM runs WHERE is_lost GROUP BY run
"""

MISMATCH_ROWS = f"""
SELECT s.id, s.name_education_type AS source_value, t.name_education_type AS target_value,
       CASE WHEN t.id IS NULL THEN 'row_missing'
            WHEN source_value IS NULL AND target_value IS NULL THEN 'both_null'
            WHEN source_value IS NULL THEN 'source_null'
            WHEN target_value IS NULL THEN 'target_null' ELSE 'changed' END AS cause
FROM {_LEFT_JOIN} WHERE {_EDUCATION_MISMATCH}
"""

GENDER_MATCHES = f"""
SELECT s.id, s.code_gender AS source_gender, t.code_gender AS target_gender,
       s.amt_income_total AS source_income, t.amt_income_total AS target_income
FROM {_INNER_JOIN} AND s.code_gender = CASE WHEN lower(t.code_gender) = 'male' THEN 'M' ELSE 'F' END
"""

GENDER_SPELLINGS = f"""
SELECT id, source_gender AS source_code_gender, target_gender AS target_code_gender
FROM ({GENDER_MATCHES})
"""

_KNOWN_DEFECT_CONDITIONS = {
    "amt_income_total": "abs(t.amt_income_total / 100 - s.amt_income_total) <= 0.001",
    "days_birth": "t.days_birth = -s.days_birth",
    "flag_work_phone": "s.flag_work_phone = 0 AND t.flag_work_phone IS NULL",
    "code_gender": "s.code_gender = 'M' AND lower(t.code_gender) = 'male'"
    " OR s.code_gender = 'F' AND lower(t.code_gender) = 'female'",
}

UNEXPLAINED_CELLS = "\nUNION ALL BY NAME\n".join(
    f"""
    SELECT s.id, '{column}' AS column_name,
           s.{column}::{sql_type} AS source_{kind}, t.{column}::{sql_type} AS target_{kind}
    FROM {_INNER_JOIN}
    WHERE s.{column} IS DISTINCT FROM t.{column} AND ({_KNOWN_DEFECT_CONDITIONS.get(column, "false")}) IS NOT TRUE
    """
    for kind, sql_type, columns in (
        ("text", "VARCHAR", TEXT_COLUMNS),
        ("number", "DOUBLE", NUMERIC_COLUMNS),
    )
    for column in columns
)

COLUMN_SUMMARY = _union_per_column(
    VALUE_COLUMNS,
    f"""
    SELECT '$column' AS column_name,
           count(*) FILTER (t.id IS NULL) AS missing_rows,
           count(t.id) FILTER (s.$column IS NULL AND t.$column IS NULL) AS both_null,
           count(t.id) FILTER (s.$column IS NULL AND t.$column IS NOT NULL) AS source_null,
           count(t.id) FILTER (s.$column IS NOT NULL AND t.$column IS NULL) AS target_null,
           count(*) FILTER (s.$column = t.$column) AS equal_count,
           count(*) FILTER (s.$column <> t.$column) AS different_count,
           count(*) FILTER (s.$column IS NULL OR t.$column IS NULL) AS reported_nulls
    FROM {_LEFT_JOIN}
    """,
)

SCALE_FACTORS = f"""
SELECT {_SCALE_FACTOR} AS factor, count(*) AS pair_count, count(*) / sum(count(*)) OVER () AS share,
       min(s.id) AS min_id, max(s.id) AS max_id
FROM {_INNER_JOIN} GROUP BY 1
"""

SIGN_PATTERNS = f"""
WITH pairs AS (
    SELECT s.days_birth::HUGEINT AS a, t.days_birth::HUGEINT AS b,
           CASE WHEN a IS NULL OR b IS NULL THEN 'unknown' WHEN a = b THEN 'equal'
                WHEN a = -b THEN 'flipped' WHEN sign(a) * sign(b) < 0 THEN 'flipped_and_changed'
                ELSE 'changed' END AS pattern
    FROM {_INNER_JOIN}
)
SELECT pattern, count(*) AS pair_count, (sum(a + b) FILTER (a <> b))::BIGINT AS residual_sum,
       (sum(abs(a + b)) FILTER (a <> b))::BIGINT AS residual_abs_sum
FROM pairs GROUP BY pattern
"""

CATEGORY_MAPPING = _union_per_column(
    TEXT_COLUMNS,
    f"""
    SELECT '$column' AS column_name, *,
           row_count / sum(row_count) OVER (PARTITION BY source_value) AS share,
           EXISTS (FROM application_target WHERE $column = source_value) AS in_target
    FROM (SELECT s.$column AS source_value, t.id IS NOT NULL AS is_paired,
                 t.$column AS target_value, count(*) AS row_count
          FROM {_LEFT_JOIN} GROUP BY ALL)
    """,
)

RELINKED_IDS = f"""
WITH lost AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no
    FROM (SELECT DISTINCT s.* FROM {_ANTI_JOIN} WHERE s.id IS NOT NULL)
),
orphans AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no
    FROM (SELECT DISTINCT t.* FROM application_target t ANTI JOIN application_source USING (id))
)
SELECT s.id AS source_id, t.id AS target_id,
       count(*) OVER (PARTITION BY s.row_no) AS source_matches,
       count(*) OVER (PARTITION BY t.row_no) AS target_matches,
       source_matches = 1 AND target_matches = 1 AS is_safe
FROM lost s JOIN orphans t
  ON s.name_education_type = t.name_education_type AND s.days_employed = t.days_employed
 AND abs(s.days_birth) = abs(t.days_birth)
WHERE abs(t.amt_income_total - s.amt_income_total) <= 0.001
   OR abs(t.amt_income_total / 100 - s.amt_income_total) <= 0.001
"""

REPAIRED_TARGET = """
WITH trusted AS (
    FROM (SELECT DISTINCT * FROM application_source WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
assessed AS (
    SELECT t, s,
           t.amt_income_total <> s.amt_income_total
               AND abs(t.amt_income_total / 100 - s.amt_income_total) <= 0.001 AS income,
           t.days_birth <> s.days_birth AND t.days_birth = -s.days_birth AS birth,
           t.flag_work_phone IS NULL AND s.flag_work_phone IS NOT NULL AS phone
    FROM application_target t LEFT JOIN trusted s ON s.id = t.id
)
SELECT t.id, t.code_gender, if(income, s.amt_income_total, t.amt_income_total) AS amt_income_total,
       t.name_education_type, if(birth, s.days_birth, t.days_birth) AS days_birth,
       if(phone, s.flag_work_phone, t.flag_work_phone) AS flag_work_phone,
       t.name_income_type, t.occupation_type, t.days_employed, t.cnt_children,
       if(income, ['income'], []) || if(birth, ['birth'], []) || if(phone, ['phone'], []) AS fixes
FROM assessed
UNION ALL
SELECT s.*, ['inserted'] FROM trusted s ANTI JOIN application_target USING (id)
"""

PUBLISH_GATE = f"""
WITH checks(rule_name, violations) AS (
    SELECT 'null_id', count(*) FROM application_target WHERE id IS NULL
    UNION ALL
    SELECT 'repeated_id', count(id)
    FROM (SELECT id FROM application_target GROUP BY id HAVING count(*) > 1)
    UNION ALL
    SELECT 'missing_row', count(*) FROM {_ANTI_JOIN}
    UNION ALL
    SELECT 'extra_row', count(id) FROM application_target ANTI JOIN application_source USING (id)
    UNION ALL
    SELECT 'changed_pair', count(*) FROM {_INNER_JOIN}
    WHERE {" OR ".join(f"s.{column} IS DISTINCT FROM t.{column}" for column in VALUE_COLUMNS)}
)
SELECT *, sum(violations) OVER () = 0 AS published,
       if(sum(violations) OVER () = 0, (SELECT count(*) FROM application_target),
          (SELECT count(*) FROM application_source)) AS visible_rows
FROM checks
"""

BLOCK_AGREEMENT = f"""
SELECT (id - (id % 100 + 100) % 100) // 100 AS block_no,
       sum(in_source)::BIGINT AS source_rows, sum(in_target)::BIGINT AS target_rows,
       bool_and(in_source = in_target) AS is_same
FROM (SELECT id, count(*) FILTER (side = 'source') AS in_source,
             count(*) FILTER (side = 'target') AS in_target
      FROM ({SOURCE_TARGET_UNION}) GROUP BY id, {", ".join(UNCHANGED_COLUMNS)})
GROUP BY 1
"""

CONTROL_TOTALS = "\nUNION ALL\n".join(f"""
    SELECT '{side}' AS side, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS null_count, count(*) FILTER (v = 0) AS zero_count,
           count(*) FILTER (v < 0) AS negative_count, count(DISTINCT v) AS distinct_count,
           min(v)::DOUBLE AS min_value, max(v)::DOUBLE AS max_value, sum(v)::DOUBLE AS sum_value
    FROM (SELECT {column} AS v FROM application_{side})
    """ for side in ("source", "target") for column in NUMERIC_COLUMNS)

DISTRIBUTION_SHIFT = _union_per_column(
    NUMERIC_COLUMNS,
    f"""
    (WITH sizes AS (
        SELECT (SELECT count($column) FROM application_source) AS source_count,
               (SELECT count($column) FROM application_target) AS target_count
    ),
    widest AS (
        SELECT $column::DOUBLE AS gap_at,
               abs(count(*) FILTER (side = 'source') OVER (ORDER BY $column) * target_count
                   - count(*) FILTER (side = 'target') OVER (ORDER BY $column) * source_count) AS gap
        FROM ({SOURCE_TARGET_UNION}) JOIN sizes ON source_count > 0 AND target_count > 0
        WHERE $column IS NOT NULL ORDER BY gap DESC, $column LIMIT 1
    )
    SELECT '$column' AS column_name, source_count, target_count,
           gap / (source_count * target_count) AS max_gap, gap_at
    FROM sizes POSITIONAL JOIN widest)
    """,
)

_RULE_VALUE = (
    "CASE column_name "
    + " ".join(f"WHEN '{c}' THEN {c}" for c in TEXT_COLUMNS)
    + " END"
)
_RULE_SELECTION_CTES = ",".join(f"""
    rule_{round_no} AS MATERIALIZED (
        SELECT {round_no} AS round_no, column_name, {_RULE_VALUE} AS rule_value,
               count(*) AS row_count, count(*) FILTER (is_missing) AS missing_count,
               all_missing - missing_count AS missing_left,
               missing_count * all_rows - row_count * all_missing AS excess
        FROM (SELECT *, unnest({list(TEXT_COLUMNS)}) AS column_name,
                     (SELECT count(*) FROM left_{round_no - 1}) AS all_rows,
                     (SELECT count(*) FROM left_{round_no - 1} WHERE is_missing) AS all_missing
              FROM left_{round_no - 1})
        GROUP BY column_name, rule_value, all_rows, all_missing HAVING excess > 0
        ORDER BY excess DESC, column_name, rule_value NULLS FIRST LIMIT 1
    ),
    left_{round_no} AS MATERIALIZED (
        FROM left_{round_no - 1}
        SEMI JOIN rule_{round_no} ON {_RULE_VALUE} IS DISTINCT FROM rule_value
    )""" for round_no in range(1, 6))

LOSS_RULES = f"""
WITH left_0 AS MATERIALIZED (
    SELECT *, NOT EXISTS (FROM application_target t WHERE t.id = s.id) AS is_missing
    FROM application_source s
), {_RULE_SELECTION_CTES}
SELECT * EXCLUDE (excess) FROM ({" UNION ALL ".join(f"FROM rule_{n}" for n in range(1, 6))})
"""
