"""Column definitions and known migration defects for the credit applications table."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lower, try_add, when

from loadwright.functions.scalars import holds

KEY = "id"
GENDER = "code_gender"
INCOME = "amt_income_total"
EDUCATION = "name_education_type"
BIRTH = "days_birth"
PHONE = "flag_work_phone"
INCOME_TYPE = "name_income_type"
OCCUPATION = "occupation_type"
EMPLOYED = "days_employed"
CHILDREN = "cnt_children"

VALUE_COLUMNS = (
    GENDER,
    INCOME,
    EDUCATION,
    BIRTH,
    PHONE,
    INCOME_TYPE,
    OCCUPATION,
    EMPLOYED,
    CHILDREN,
)
TEXT_COLUMNS = (GENDER, EDUCATION, INCOME_TYPE, OCCUPATION)
NUMERIC_COLUMNS = (INCOME, BIRTH, PHONE, EMPLOYED, CHILDREN)
# Columns not affected by any known defect.
UNCHANGED_COLUMNS = (EDUCATION, INCOME_TYPE, OCCUPATION, EMPLOYED, CHILDREN)

INCOME_FACTOR = 100
INCOME_TOLERANCE = 0.001
# Maps each source gender code to its full label in the target.
GENDER_WORDS = {"M": "male", "F": "female"}


def is_scaled(source: Column, target: Column) -> Column:
    """Check whether the target equals the source times ``INCOME_FACTOR``, within tolerance."""
    return holds(F.abs(target / INCOME_FACTOR - source) <= INCOME_TOLERANCE)


def is_negated(source: Column, target: Column) -> Column:
    return holds(try_add(source, target) == 0)


def is_zero_lost(source: Column, target: Column) -> Column:
    return holds((source == 0) & target.isNull())


def is_spelled_out(source: Column, target: Column) -> Column:
    expected_label = coalesce(
        *(when(source == code, label) for code, label in GENDER_WORDS.items())
    )
    return holds(lower(target) == expected_label)


KNOWN_DEFECTS = {
    INCOME: is_scaled,
    BIRTH: is_negated,
    PHONE: is_zero_lost,
    GENDER: is_spelled_out,
}
