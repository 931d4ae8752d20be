"""User indicator definitions and their published labels."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Conditional indicators: maps each kind to the SQL predicate that a user must satisfy.
CONDITIONS = {
    "over_40": "age > 40",
    "mastercard": "card_type = 'Mastercard'",
    "not_usd": "currency != 'USD'",
    "harvard": "university = 'Harvard University'",
}
# Grouping columns: a share is computed for each distinct value.
GROUP_COLUMNS = ("state", "university")
# User fields required to compute all indicators.
INDICATOR_FIELDS = ("id", "age", "card_type", "currency", "state", "university")

# Downstream consumers match on these exact labels, misspellings included. Group labels are
# prefixes to which the group value is appended.
LABELS = {
    "over_40": "Maior 40 anos (Geral)",
    "mastercard": "Sao clientes mastercard",
    "not_usd": "Cartao em moeda diferente de USD",
    "harvard": "Estudaram em Havard",
    "state": "Moram em ",
    "university": "Trabalha em ",
}


def indicator_predicates() -> dict[str, Column]:
    return {kind: expr(condition) for kind, condition in CONDITIONS.items()}
