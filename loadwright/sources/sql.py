"""Response validation in DuckDB SQL, shared by the queries that read stored responses."""


def _validation_sql(
    table: str,
    has_bad_status: str,
    has_error_flag: str,
    payload_field: str,
    payload_type: str,
) -> str:
    return f"""
    SELECT *,
           CASE WHEN status IS NULL THEN 'no_answer'
                WHEN {has_bad_status} THEN 'bad_status'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                WHEN {has_error_flag} THEN 'error_flag'
                WHEN json_type(doc, '$.{payload_field}') IS DISTINCT FROM '{payload_type}' THEN 'no_data'
           END AS reason
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM {table})
    """


def json_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


_HAS_ERROR_FLAG = "(doc -> '$.error')::VARCHAR IS DISTINCT FROM 'false'"

VALIDATED_USER_RESPONSES = _validation_sql(
    "user_responses", "status <> 200", "false", "users", "ARRAY"
)
VALIDATED_STATE_RESPONSES = _validation_sql(
    "state_responses", "status >= 400", _HAS_ERROR_FLAG, "data", "OBJECT"
)
VALIDATED_CITY_RESPONSES = _validation_sql(
    "city_responses", "status >= 400", _HAS_ERROR_FLAG, "data", "ARRAY"
)
