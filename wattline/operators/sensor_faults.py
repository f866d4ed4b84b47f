"""Detect plug faults: gaps, counter resets, stuck values, clock skew, inconsistencies, spikes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from wattline.functions.clock import DAY, HOUR, day_start
from wattline.functions.numbers import floor_div
from wattline.functions.samples import QUARTILES
from wattline.operators.consumption import counter_increment, watt_seconds_held
from wattline.operators.energy import when_property
from wattline.operators.series import (
    MAX_GAP_SECONDS,
    both_series,
    load_series,
    seconds_since_previous,
    with_previous_reading,
    work_series,
)
from wattline.plans.pruning import drop_null_rows
from wattline.plans.sequences import BIGINT_SPANS, find_runs, with_running_aggregate
from wattline.plans.sizing import estimate_task_count
from wattline.schema import LOAD, PLUG_KEY, WORK
from wattline.session import checkpoint

WATT_SECONDS_PER_KWH = 3_600_000


def reporting_gaps(readings: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Find gaps longer than ``max_gap`` seconds between a plug's consecutive readings."""
    key_cols = (*PLUG_KEY, "timestamp")
    plug_timestamps = drop_null_rows(readings.select(*key_cols), *key_cols).distinct()
    return (
        with_previous_reading(plug_timestamps)
        .filter(seconds_since_previous() > max_gap)
        .select(
            *PLUG_KEY,
            F.col("previous_timestamp").alias("gap_start"),
            F.col("timestamp").alias("gap_end"),
            seconds_since_previous().alias("gap_seconds"),
        )
    )


def counter_resets(readings: DataFrame) -> DataFrame:
    """Return work readings where the counter decreased, along with the previous reading."""
    lagged = with_previous_reading(work_series(readings))
    return lagged.filter(F.col("value") < F.col("previous_value"))


def frozen_load_periods(
    readings: DataFrame, min_readings: int = 6, min_seconds: int = 6 * HOUR
) -> DataFrame:
    """Find long periods in which a plug reports a constant non-zero load."""
    series = load_series(readings)
    num_tasks = estimate_task_count(readings)
    runs = find_runs(
        series, PLUG_KEY, "timestamp", "value", F.col("value"), DAY, tasks=num_tasks
    )
    return runs.filter(
        (F.col("state") != 0)
        & (F.col("row_count") >= min_readings)
        & (F.col("run_end") - F.col("run_start") >= min_seconds)
    ).select(
        *PLUG_KEY,
        F.col("run_start").alias("period_start"),
        F.col("run_end").alias("period_end"),
        F.col("row_count").alias("readings"),
        F.col("state").alias("value"),
    )


def load_work_consistency(readings: DataFrame) -> DataFrame:
    """Return each plug's energy integrated from load, its counter energy, and their ratio."""
    load_kwh = F.sum(when_property(LOAD, watt_seconds_held())) / WATT_SECONDS_PER_KWH
    return (
        with_previous_reading(both_series(readings))
        .groupBy(*PLUG_KEY)
        .agg(
            load_kwh.alias("load_kwh"),
            F.sum(when_property(WORK, counter_increment())).alias("counter_kwh"),
        )
        .withColumn("ratio", F.try_divide("load_kwh", "counter_kwh"))
    )


def misdated_readings(
    stored: DataFrame,
    max_error: int = DAY,
    ids_per_block: int = 1_024,
    min_block_rows: int = 10,
) -> DataFrame:
    """Find readings timestamped more than ``max_error`` seconds from the time their id implies.

    Ids increase with time, so the median timestamp of an id block approximates when its readings
    were taken. A block is an anchor if it has enough rows and its interquartile range is at most
    ``max_error``. Readings in other blocks are bounded by the nearest anchors on either side.
    ``expected_timestamp`` is the reading's timestamp clamped to its bounds.

    Readings that no anchor confirms or contradicts are also returned, with null
    ``expected_timestamp`` and ``clock_error``.
    """
    ts = F.col("timestamp")
    block = floor_div("id", ids_per_block).alias("block")
    readings = drop_null_rows(stored, "timestamp").select(
        "id", "shard", *PLUG_KEY, ts, block
    )
    q1, median, q3 = (
        F.percentile(ts, list(QUARTILES.values()))[index] for index in range(3)
    )
    is_anchor = (F.count("*") >= min_block_rows) & (q3 - q1 <= max_error)
    anchor = F.when(
        is_anchor, F.struct("block", median.try_cast("bigint").alias("time"))
    )
    blocks = readings.groupBy("block").agg(
        anchor.alias("landmark"), (-F.col("block")).alias("back")
    )
    for name, agg_fn, order_col in (
        ("before", F.max, "block"),
        ("after", F.min, "back"),
    ):
        blocks = checkpoint(blocks)
        blocks = with_running_aggregate(
            blocks, name, agg_fn, F.col("landmark"), [], order_col, BIGINT_SPANS
        )

    earliest = F.col("before.time")
    latest = F.col("after.time")
    expected = F.least(F.greatest(ts, earliest), latest)
    is_misdated = F.abs(ts - expected) > max_error
    is_bounded = earliest.isNotNull() & latest.isNotNull()
    is_near_anchor = (F.abs(ts - F.coalesce(earliest, latest)) <= max_error).eqNullSafe(
        True
    )
    return (
        readings.join(blocks, "block")
        .filter(is_misdated | ~(is_bounded | is_near_anchor))
        .select(
            *readings.columns[:-1],
            F.when(is_misdated, expected).alias("expected_timestamp"),
        )
        .withColumn("clock_error", ts - F.col("expected_timestamp"))
    )


def rolling_load_anomalies(
    readings: DataFrame,
    max_z_score: float = 4.5,
    min_history: int = 12,
    min_std: float = 0.01,
) -> DataFrame:
    """Find loads whose absolute z-score against the previous 24 hours exceeds ``max_z_score``."""
    z_score = F.try_divide(F.col("value") - F.col("history_mean"), F.col("history_std"))
    return (
        _with_rolling_day_stats(load_series(readings))
        .withColumn("z_score", z_score)
        .filter(
            (F.col("history_count") >= min_history)
            & (F.col("history_std") > min_std)
            & (F.abs("z_score") > max_z_score)
        )
        .drop("history_count")
    )


def _with_rolling_day_stats(series: DataFrame) -> DataFrame:
    """Add count, mean and standard deviation of the plug's readings 1 to 86,400 seconds earlier.

    Spark recomputes a sliding frame for every row, which is quadratic for a plug that reports
    each second. The 24 hours are therefore split into the current day so far and the rest of the
    previous day. Both are expanding frames, computed in one pass, and their moments are pooled.
    """
    current_day = day_start("timestamp")
    exploded = series.select(
        "*",
        (F.col("timestamp") - current_day).alias("second"),
        F.posexplode(F.array(current_day, current_day + DAY)).alias("days_ago", "day"),
    )
    day_window = Window.partitionBy(*PLUG_KEY, "day")
    preceding = day_window.orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    remaining = day_window.orderBy(F.desc("second")).rangeBetween(
        Window.unboundedPreceding, 0
    )

    def compute_moments(
        prefix: str, days_ago: int, frame: WindowSpec
    ) -> dict[str, Column]:
        value = F.when(F.col("days_ago") == days_ago, F.col("value").cast("double"))
        return {
            f"{prefix}_count": F.count(value).over(frame),
            f"{prefix}_mean": F.avg(value).over(frame),
            f"{prefix}_variance": F.var_pop(value).over(frame),
        }

    moment_cols = {
        **compute_moments("new", 0, preceding),
        **compute_moments("old", 1, remaining),
    }
    count = F.col("new_count") + F.col("old_count")
    w_new = F.try_divide("new_count", count)
    w_old = F.try_divide("old_count", count)
    delta = F.col("new_mean") - F.col("old_mean")
    variance = (
        w_new * F.col("new_variance")
        + w_old * F.col("old_variance")
        + w_new * w_old * delta * delta
    )
    return (
        exploded.withColumns(moment_cols)
        .filter(F.col("days_ago") == 0)
        .fillna(0, subset=list(moment_cols))
        .select(
            *series.columns,
            count.alias("history_count"),
            (w_new * F.col("new_mean") + w_old * F.col("old_mean")).alias(
                "history_mean"
            ),
            F.sqrt(variance).alias("history_std"),
        )
    )
