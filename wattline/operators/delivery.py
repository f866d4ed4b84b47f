"""Delivery checks for readings, from the export files through the topic to the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.clock import HOUR
from wattline.functions.numbers import floor_div
from wattline.operators.exports import coerce_readings, extract_data_rows
from wattline.operators.messages import (
    check_messages,
    extract_message_ids,
    filter_valid_messages,
)
from wattline.plans.quantiles import rank_values
from wattline.plans.sequences import BIGINT_SPANS, with_previous, with_running_aggregate
from wattline.plans.sizing import estimate_task_count
from wattline.session import checkpoint


def reconcile_delivery(
    lines: DataFrame, messages: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count the rows of each export file that are invalid, stored, sent but not stored, or unsent.

    Only ids are compared. A message counts as sent if its id can be parsed, even if it is
    otherwise invalid.
    """
    num_tasks = estimate_task_count(lines, messages, stored)
    # Ids are unique within a shard, but the topic may contain any number of duplicates.
    sent_ids = (
        extract_message_ids(messages).distinct().withColumn("is_stored", F.lit(False))
    )
    delivery_status = (
        stored.select("id", F.lit(True).alias("is_stored"))
        .unionByName(sent_ids)
        .repartition(num_tasks, "id")
        .groupBy("id")
        .agg(F.max("is_stored").alias("is_stored"))
    )
    # Pre-aggregate so a hot id has one row per file. Invalid rows get a null id and skip the join.
    export_counts = checkpoint(
        coerce_readings(extract_data_rows(lines))
        .groupBy("file_name", F.when(F.col("reason").isNull(), F.col("id")).alias("id"))
        .agg(F.count("*").alias("copies"))
    )
    status_conditions = {
        "bad_rows": F.col("id").isNull(),
        "stored_rows": F.col("is_stored"),
        "sent_rows": ~F.col("is_stored"),
        "unsent_rows": F.col("id").isNotNull() & F.col("is_stored").isNull(),
    }
    count_exprs = (
        F.zeroifnull(F.sum(F.when(condition, F.col("copies")))).alias(name)
        for name, condition in status_conditions.items()
    )
    return (
        export_counts.filter(F.col("id").isNotNull())
        .repartition(num_tasks, "id")
        .join(delivery_status, "id", "left")
        .unionByName(
            export_counts.filter(F.col("id").isNull()), allowMissingColumns=True
        )
        .unionByName(lines.select("file_name"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(*count_exprs)
    )


def missing_id_ranges(readings: DataFrame) -> DataFrame:
    """Return the gaps between the minimum and maximum stored id as inclusive ranges."""
    adjacent_ids = with_previous(
        readings.select("id").distinct(), [], "id", BIGINT_SPANS
    )
    return adjacent_ids.filter(F.col("id") - 1 > F.col("previous_id")).select(
        (F.col("previous_id") + 1).alias("first_missing"),
        (F.col("id") - 1).alias("last_missing"),
        (F.col("id") - 1 - F.col("previous_id")).alias("missing_count"),
    )


def message_lateness(messages: DataFrame) -> DataFrame:
    """Count valid messages by hours of lateness relative to the maximum event time seen so far.

    ``cumulative_share`` is the fraction that a watermark of ``late_hours`` would keep.
    """
    arrivals = checkpoint(
        filter_valid_messages(check_messages(messages))
        .filter(F.col("timestamp").isNotNull())
        .select("message_offset", "timestamp")
    )
    with_max_event_time = with_running_aggregate(
        arrivals,
        "newest",
        F.max,
        F.col("timestamp"),
        [],
        "message_offset",
        BIGINT_SPANS,
    )
    late_hours = floor_div(F.col("newest") - F.col("timestamp") + (HOUR - 1), HOUR)
    return rank_values(
        with_max_event_time.select(late_hours.alias("late_hours")), [], "late_hours"
    ).select(
        F.col("value").alias("late_hours"),
        F.col("equal").alias("messages"),
        ((F.col("below") + F.col("equal")) / F.col("group_size")).alias(
            "cumulative_share"
        ),
    )
