from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpus import DOCUMENT_SCHEMA

# Column names that the operators use internally.
CLASHING_NAMES = (
    "fields key rank count row size weight origin node member fingerprint component_id reference kept "
    "n_words spans redacted licenses token_ids decoded host scope gram Copies vocabulary twin"
).split()


@pytest.fixture
def with_clashes() -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.withColumns(
        dict.fromkeys([*CLASHING_NAMES, "a.b"], lit("theirs"))
    )


@pytest.fixture
def documents(frame, with_clashes) -> Callable[..., DataFrame]:
    """Build a documents DataFrame from rows, adding columns that collide with the operators' own."""
    return lambda *rows: with_clashes(frame(DOCUMENT_SCHEMA, *rows))
