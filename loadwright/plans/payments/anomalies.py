"""Detect anomalous payment files by comparing them with a baseline of daily metrics.

The same metrics are computed for each historical day and each file. The baseline uses the median
across days as the expected value and the median absolute deviation (MAD) as the spread, which makes
it robust to outliers in the history. Expected volume is fitted separately for each day of the week.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    log1p,
    median,
    size,
    sqrt,
    struct,
    var_pop,
    weekday,
    when,
)

from loadwright.functions.scalars import folded, holds, is_finite, total
from loadwright.operators.shaping import union_by_name
from loadwright.plans.payments.drops import RecordedDrops
from loadwright.plans.payments.fields import PAYMENT_FIELDS
from loadwright.sinks.tables import Table
from loadwright.workspace import create_local_df, materialize_sized

VOLUME_METRIC = "volume"
OTHER_CHANNELS_METRIC = "share of other channels"
# A metric is anomalous when its absolute z-score exceeds this threshold.
ALERT_THRESHOLD = 5.0
# With millions of rows a day any difference is statistically significant, so these lower bounds on
# the spread enforce a minimum effect size. At the alert threshold they correspond to about 40% of
# the volume, 10% of the amounts, or 5 percentage points of a share near 50%.
LEAST_VOLUME_SPREAD, LEAST_SPREAD = 0.07, 0.02
# Converts a MAD to a standard deviation, assuming normally distributed daily values.
_MAD_TO_SIGMA = 1.4826


def score_files(
    history: DataFrame, drops: RecordedDrops, baseline_table: Table
) -> DataFrame:
    """Fit and persist the baseline, then score every file against it.

    Returns one row per ``drop_id`` with its ``record_count``, its largest absolute z-score as
    ``score``, the ``reasons`` to quarantine it, and ``is_unusual`` if there are any. Each file
    covers the day before its arrival.
    """
    dated_history = history.withColumn("day", col("received_at").cast("date"))
    known_channels = materialize_sized(
        history.select(folded("channel").alias("channel")).dropna().distinct()
    )
    daily_metrics = (
        dated_history.groupBy("day")
        .agg(_aggregate_metrics().alias("measures"))
        .select("day", inline("measures"))
    )
    baseline_table.replace(
        _fit_baseline(
            daily_metrics.unionByName(
                _channel_shares(dated_history, "day", known_channels)
            )
        )
    )

    file_summaries = materialize_sized(drops.summarize(measures=_aggregate_metrics()))
    file_metrics = file_summaries.filter("is_sound").select(
        "drop_id", inline("measures")
    )
    channel_metrics = _channel_shares(drops.payments(), "drop_id", known_channels)
    scored_metrics = (
        file_summaries.drop("measures")
        .join(file_metrics.unionByName(channel_metrics), "drop_id", "left")
        .withColumn("day", expr("date(arrived_at) - 1"))
        .withColumn("season", _seasonality_key())
        .join(baseline_table.read(), ["measure", "season"], "left")
        # Add sampling variance to the day-to-day variance, since small files are noisier.
        .withColumn(
            "z", expr("(value - normal) / sqrt(pow(spread, 2) + chance_variance)")
        )
    )
    alert_expr = (
        f"if(abs(z) > {ALERT_THRESHOLD}, if(z > 0, 'high ', 'low ') || measure, NULL)"
    )
    return (
        scored_metrics.groupBy("drop_id", "arrived_at", "is_sound", "record_count")
        .agg(
            expr("max(abs(z)) AS score"),
            expr(f"sort_array(collect_list({alert_expr})) AS alarms"),
        )
        .selectExpr(
            "drop_id",
            "arrived_at",
            "record_count",
            "score",
            """CASE WHEN NOT is_sound THEN array('unreadable')
                    WHEN record_count = 0 THEN array('empty') ELSE alarms END AS reasons""",
        )
        .withColumn("is_unusual", size("reasons") > 0)
    )


def _channel_shares(
    payments: DataFrame, group_key: str, known_channels: DataFrame
) -> DataFrame:
    """Compute each known channel's share of the rows per day or file, including absent channels.

    Unknown channels are combined into a single metric.
    """
    channel_labels = known_channels.withColumn(
        "measure", concat(lit("share of channel "), "channel")
    )
    channel_counts = materialize_sized(
        payments.groupBy(group_key, folded("channel").alias("channel"))
        .count()
        .join(channel_labels, "channel", "left")
        .withColumn(
            "measure",
            when(
                col("channel").isNotNull(),
                coalesce("measure", lit(OTHER_CHANNELS_METRIC)),
            ),
        )
    )
    group_sizes = channel_counts.groupBy(group_key).agg(F.sum("count").alias("rows"))
    # The collected array has only one element per day or file.
    all_group_keys = explode(group_sizes.agg(collect_list(group_key)).scalar()).alias(
        group_key
    )
    metric_names = union_by_name(
        [
            channel_labels,
            create_local_df(
                payments.sparkSession, [[OTHER_CHANNELS_METRIC]], "measure string"
            ),
        ]
    )
    return (
        union_by_name(
            [
                channel_counts.filter("measure IS NOT NULL"),
                metric_names.select("measure", all_group_keys),
            ]
        )
        .groupBy(group_key, "measure")
        .agg(total("count").alias("count"))
        .join(group_sizes, group_key)
        .select(
            group_key,
            "measure",
            _arcsine_transform(col("count") / col("rows")).alias("value"),
            (1 / col("rows")).alias("chance_variance"),
        )
    )


def _arcsine_transform(share: Column) -> Column:
    """Apply the arcsine square root transform, which stabilizes a proportion's sampling variance."""
    return 2 * asin(sqrt(share))


def _aggregate_metrics() -> Column:
    """Build an aggregate array of payment metrics, each with its name, value and sampling variance."""
    row_count, amount = count("*"), col("amount")
    log_amount = when(is_finite(amount), log1p(F.abs(amount)))
    metrics = {
        VOLUME_METRIC: (log(row_count), 1 / row_count),
        "amounts": (avg(log_amount), (var_pop(log_amount) + 1 / row_count) / row_count),
    }
    share_conditions = {"refunds": amount < 0} | {
        f"null {name}": col(name).isNull() for name in PAYMENT_FIELDS
    }
    for name, condition in share_conditions.items():
        metrics[f"share of {name}"] = (
            _arcsine_transform(avg(holds(condition).cast("int"))),
            1 / row_count,
        )
    return array(
        *(
            struct(
                lit(name).alias("measure"),
                value.alias("value"),
                variance.alias("chance_variance"),
            )
            for name, (value, variance) in metrics.items()
        )
    )


def _seasonality_key() -> Column:
    """Return the weekday for the volume metric, and -1 (no seasonality) for all other metrics."""
    return when(col("measure") == VOLUME_METRIC, weekday("day")).otherwise(-1)


def _fit_baseline(daily_metrics: DataFrame) -> DataFrame:
    """Compute the median (``normal``) and ``spread`` for each metric and season.

    Each window partition holds only one row per day.
    """
    abs_deviation = F.abs(col("value") - col("normal"))
    spread = _MAD_TO_SIGMA * median(abs_deviation).over(Window.partitionBy("measure"))
    min_spread = when(col("measure") == VOLUME_METRIC, LEAST_VOLUME_SPREAD).otherwise(
        LEAST_SPREAD
    )
    return (
        daily_metrics.withColumn("season", _seasonality_key())
        .withColumn(
            "normal", median("value").over(Window.partitionBy("measure", "season"))
        )
        .select(
            "measure", "season", "normal", greatest(spread, min_spread).alias("spread")
        )
        .distinct()
    )
