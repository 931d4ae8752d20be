import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadwright.operators import numbering
from tests.compare import assert_same_rows


@pytest.fixture
def rows(spark, monkeypatch, as_if_huge):
    monkeypatch.setattr(numbering, "ROWS_PER_PIECE", 7)
    return spark.range(500).selectExpr(
        "if(id % 2 = 0, NULL, id % 9) AS team",
        "xxhash64(id) AS place",
        "id % 5 - 1 AS amount",
    )


@pytest.mark.parametrize("within", [[], ["team"]])
def test_running_totals_match_window_sum(rows, within):
    window = Window.partitionBy(*within).orderBy("place")
    assert_same_rows(
        numbering.running_totals(rows, ["place"], {"so_far": col("amount")}, within),
        rows.withColumn("so_far", F.sum("amount").over(window)),
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_regardless_of_partitioning(rows, partitions):
    numbered_df = numbering.add_row_numbers(
        rows.repartition(partitions), ["place"], "no"
    )
    assert [row.no for row in numbered_df.orderBy("place").collect()] == list(
        range(1, 501)
    )
