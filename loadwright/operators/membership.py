"""A compact, distributed membership filter for integer IDs.

Dense IDs, such as serial numbers, are stored exactly in 64-bit bitmaps at a few bits per ID.
Sparse IDs go into a split-block Bloom filter at about two bytes per ID. The summary is an ordinary
DataFrame, so it is built and probed without being collected on a single node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from loadwright.functions.scalars import all_of, holds, total
from loadwright.operators.shaping import union_by_name

# With fewer IDs than this, a bitmap word and its index take more space than the Bloom filter.
_IDS_PER_DENSE_WORD = 8
# A block has eight words and each ID sets one bit per word; 32 IDs give a 0.1% false positive rate.
_LANES = [f"lane_{lane}" for lane in range(8)]
_IDS_PER_BLOCK = 32


def summarize_ids(df: DataFrame, key: str) -> DataFrame:
    """Summarize the non-null keys. Bitmap rows have a ``word_no``; Bloom filter rows have a ``block_no``."""
    ids = df.select(col(key).cast("bigint").alias("id")).dropna()
    words = ids.groupBy(_word_no()).agg(bit_or(_word_bitmask()).alias("word"))
    is_dense = bit_count("word") >= _IDS_PER_DENSE_WORD

    sparse_words = words.filter(~is_dense)
    block_count = sparse_words.agg(
        ceil(total(bit_count("word")) / _IDS_PER_BLOCK)
    ).scalar()
    set_bits = F.filter(sequence(lit(0), lit(63)), lambda bit: getbit("word", bit) == 1)
    bloom_blocks = (
        sparse_words.select("word_no", explode(set_bits).alias("bit"))
        .selectExpr("shiftleft(word_no, 6) | bit AS id")
        .withColumn("block_count", block_count)
        .groupBy("block_count", _block_no())
        .agg(*(bit_or(mask).alias(lane) for lane, mask in _lane_bitmasks().items()))
    )
    return union_by_name([words.filter(is_dense), bloom_blocks])


def find_definitely_absent_keys(
    df: DataFrame, key: str, summary: DataFrame
) -> DataFrame:
    """Return the distinct keys that are definitely not in ``summary``, with their ``row_count``.

    About 0.1% of absent keys are missed due to Bloom filter false positives. A key that is present
    is never reported.
    """
    words = summary.filter("word_no IS NOT NULL").select("word_no", "word")
    bloom_blocks = summary.filter("block_no IS NOT NULL")
    probe_df = (
        df.groupBy(col(key).cast("bigint").alias("id"))
        .agg(count("*").alias("row_count"))
        .dropna()
        .withColumn(
            "block_count",
            bloom_blocks.agg(coalesce(F.max("block_count"), lit(1))).scalar(),
        )
        .select("*", _word_no(), _block_no())
        .join(words, "word_no", "left")
    )
    in_bitmap = col("word").bitwiseAND(_word_bitmask()) != 0
    in_bloom_filter = all_of(
        col(lane).bitwiseAND(mask) != 0 for lane, mask in _lane_bitmasks().items()
    )
    bitmap_misses = probe_df.filter(~in_bitmap)
    bloom_misses = (
        probe_df.filter("word IS NULL")
        .join(bloom_blocks.select("block_no", *_LANES), "block_no", "left")
        .filter(~holds(in_bloom_filter))
    )
    return union_by_name([bitmap_misses, bloom_misses]).select(
        col("id").alias(key), "row_count"
    )


def _word_no() -> Column:
    return shiftright("id", 6).alias("word_no")


def _word_bitmask() -> Column:
    return expr("shiftleft(1L, int(id & 63))")


def _block_no() -> Column:
    return pmod(xxhash64("id"), col("block_count")).alias("block_no")


def _lane_bitmasks() -> dict[str, Column]:
    """Return an ID's single-bit mask for each lane, using six bits of a second hash per lane."""
    return {
        lane: expr(
            f"shiftleft(1L, int(shiftright(xxhash64(id, 1), {6 * lane_index}) & 63))"
        )
        for lane_index, lane in enumerate(_LANES)
    }
