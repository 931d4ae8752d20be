import pytest
from pyspark.sql.functions import count

from loadwright.operators.shaping import get_latest_per_key, normalize_headers


def test_normalize_headers_is_idempotent_and_preserves_values(frame):
    normalized_df = normalize_headers(
        frame("` ID ` int, `Due Date` string", (1, " X "))
    )
    assert (
        normalized_df.columns
        == normalize_headers(normalized_df).columns
        == ["id", "due date"]
    )
    assert normalized_df.first() == (1, " X ")


def test_normalize_headers_raises_on_name_collision(frame):
    with pytest.raises(ValueError, match="collide"):
        normalize_headers(frame("A int, ` a` int"))


def test_get_latest_per_key_returns_entire_row_including_nulls(frame):
    df = frame(
        "key int, at int, text string", (1, 2, None), (1, 1, "old"), (1, None, "z")
    )
    latest_df = get_latest_per_key(df, ["key"], ["at"], copies=count("*"))
    assert latest_df.collect() == [(1, 2, None, 3)]
