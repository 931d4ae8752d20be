"""An exact edit-distance similarity join that avoids a cross join of words and names.

If a name is split into ``max_distance + 1`` segments, any match contains at least one segment
unchanged and near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Candidate
pairs can therefore be found by an equi-join of name segments with a few substrings of each word.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein


def find_fuzzy_matches(
    words_df: DataFrame, names_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return every ``word`` and ``name`` pair with a Levenshtein ``distance`` of at most ``max_distance``.

    Both inputs must contain distinct, non-null strings. Distances are measured in code points.
    """
    num_segments = max_distance + 1
    start_sql = f"int(name_length * segment_no DIV {num_segments})"
    width_sql = f"int(name_length * (segment_no + 1) DIV {num_segments}) - {start_sql}"
    index_df = names_df.selectExpr(
        "name",
        "length(name) AS name_length",
        f"explode(sequence(0, {max_distance})) AS segment_no",
    ).withColumn("segment", expr(f"substr(name, 1 + {start_sql}, {width_sql})"))

    # Some unchanged segment has no more edits before it than preceding segments, and likewise after it.
    alignments_sql = ", ".join(
        f"({length_diff}, {segment_no}, {shift})"
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_no in range(num_segments)
        for shift in range(-segment_no, segment_no + 1)
        if abs(length_diff - shift) <= max_distance - segment_no
    )
    probes_df = (
        words_df.selectExpr(
            "word", f"inline(array({alignments_sql})) AS (growth, segment_no, shift)"
        )
        .withColumn("name_length", expr("length(word) - growth"))
        .filter(f"name_length >= 0 AND {start_sql} + shift >= 0")
        .withColumn(
            "segment", expr(f"substr(word, 1 + {start_sql} + shift, {width_sql})")
        )
    )
    return (
        probes_df.join(index_df, ["name_length", "segment_no", "segment"])
        .select(
            "word", "name", levenshtein("word", "name", max_distance).alias("distance")
        )
        .filter("distance >= 0")
        .distinct()
    )
