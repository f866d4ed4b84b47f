"""Incremental views over a stream of readings, which may arrive out of order.

Without a watermark, Spark's stateful operators would retain every key indefinitely, in addition to
the result table. These views avoid that state by merging partial results in the table itself.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.clock import HOUR, MINUTE
from wattline.functions.numbers import floor_to, floor_div
from wattline.operators.energy import filter_by_property, when_property
from wattline.operators.presence import merge_periods, aggregate_time_buckets
from wattline.operators.series import MAX_GAP_SECONDS, SERIES_CODES, complete_readings
from wattline.plans.lookups import Lookup
from wattline.plans.pruning import build_range_filter, drop_null_rows
from wattline.plans.sizing import estimate_task_count
from wattline.schema import LOAD, PLUG_KEY, WORK
from wattline.session import cached
from wattline.sources.batch_tables import AppendTable, LayeredTable
from wattline.streaming.views import PLUG_COLUMNS, IncrementalView

_LOAD_WORK_COLUMNS = (
    f"{PLUG_COLUMNS}, "
    "load_timestamp bigint, load_value float, work_timestamp bigint, work_value float"
)


class SlidingHouseLoadView(IncrementalView):
    """Count, mean and peak of each house's load readings over sliding windows.

    A window starts every ``slide_seconds`` and spans ``slides_per_window`` slide intervals. A late
    reading updates only the windows that contain it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        slide_seconds: int = 15 * MINUTE,
        slides_per_window: int = 4,
    ) -> None:
        super().__init__(spark, folder)
        self._slide = slide_seconds
        self._slides = slides_per_window
        schema = (
            "house_id bigint, window_start bigint, "
            "readings bigint, load_sum double, mean_load double, peak_load float"
        )
        self._windows = LayeredTable(spark, f"{folder}/result", schema, self._add_up)

    def apply(self, batch: DataFrame, label: str) -> None:
        loads = drop_null_rows(
            filter_by_property(batch, LOAD), "house_id", "timestamp", "value"
        )
        slide_aggs = loads.groupBy(
            "house_id", floor_to("timestamp", self._slide).alias("step")
        ).agg(
            F.count("*").alias("readings"),
            F.sum("value").alias("load_sum"),
            F.max("value").alias("peak_load"),
        )
        window_starts = F.array(
            *(F.col("step") - i * self._slide for i in range(self._slides))
        )
        self._windows.add(
            slide_aggs.withColumn("window_start", F.explode(window_starts)), label
        )

    def read(self) -> DataFrame:
        return self._windows.read().drop("load_sum")

    @staticmethod
    def _add_up(partial_aggs: DataFrame) -> DataFrame:
        return (
            partial_aggs.groupBy("house_id", "window_start")
            .agg(
                F.sum("readings").alias("readings"),
                F.sum("load_sum").alias("load_sum"),
                F.max("peak_load").alias("peak_load"),
            )
            .withColumn("mean_load", F.col("load_sum") / F.col("readings"))
        )


class PlugStateView(IncrementalView):
    """Latest load and work reading per plug, by event time rather than arrival order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._plugs = LayeredTable(
            spark, f"{folder}/result", _LOAD_WORK_COLUMNS, self._newest
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        series_columns = (
            when_property(code, F.col(name)).alias(f"{series}_{name}")
            for series, code in SERIES_CODES.items()
            for name in ("timestamp", "value")
        )
        self._plugs.add(
            complete_readings(batch, LOAD, WORK).select(*PLUG_KEY, *series_columns),
            label,
        )

    def read(self) -> DataFrame:
        return self._plugs.read()

    @staticmethod
    def _newest(states: DataFrame) -> DataFrame:
        latest_exprs = (
            F.max(F.struct(f"{s}_timestamp", f"{s}_value")).alias(s)
            for s in SERIES_CODES
        )
        return (
            states.groupBy(*PLUG_KEY)
            .agg(*latest_exprs)
            .select(*PLUG_KEY, "load.*", "work.*")
        )


class OnlinePeriodView(IncrementalView):
    """Periods of continuous activity per house. Late rows can extend or merge periods."""

    def __init__(
        self, spark: SparkSession, folder: str, max_silence: int = MAX_GAP_SECONDS
    ) -> None:
        super().__init__(spark, folder)
        self._max_silence = max_silence
        schema = (
            "house_id bigint, period_start bigint, period_end bigint, readings bigint"
        )
        merge = partial(merge_periods, by=["house_id"], max_gap=max_silence)
        self._periods = LayeredTable(spark, f"{folder}/result", schema, merge)

    def apply(self, batch: DataFrame, label: str) -> None:
        activity = drop_null_rows(batch, "house_id", "timestamp")
        partial_periods = aggregate_time_buckets(
            activity, ["house_id"], F.col("timestamp"), self._max_silence
        )
        self._periods.add(partial_periods, label)

    def read(self) -> DataFrame:
        return self._periods.read()


class LoadWorkPairView(IncrementalView):
    """Load readings joined to the same plug's work readings up to ``max_lead`` seconds earlier.

    A pair is appended as soon as both sides have arrived. Previous readings are stored in a table
    sorted by time. Each batch scans it once, for the same or adjacent time slots of its own plugs.
    """

    _READING = (*PLUG_KEY, "slot", "property", "timestamp", "value")
    _SLOT = (*PLUG_KEY, "slot")

    def __init__(
        self, spark: SparkSession, folder: str, max_lead: int = MINUTE
    ) -> None:
        super().__init__(spark, folder)
        self._max_lead = max_lead
        self._slot_seconds = max(max_lead, 1)
        reading_schema = (
            f"{PLUG_COLUMNS}, slot bigint, property int, timestamp bigint, value float"
        )
        self._seen = LayeredTable(
            spark, f"{folder}/seen_readings", reading_schema, self._by_time
        )
        self._pairs = AppendTable(spark, f"{folder}/result", _LOAD_WORK_COLUMNS)

    def apply(self, batch: DataFrame, label: str) -> None:
        slot = floor_div("timestamp", self._slot_seconds)
        incoming = complete_readings(batch, LOAD, WORK).withColumn("slot", slot)
        readings = incoming.select(*self._READING, F.lit(True).alias("is_new"))
        if self._seen.batch_count():
            existing = self._earlier_beside(incoming).withColumn("is_new", F.lit(False))
            readings = readings.unionByName(existing)
        num_partitions = estimate_task_count(readings)
        grouped = readings.repartition(num_partitions, *self._READING).groupBy(
            *self._READING
        )
        with cached(grouped.agg(F.min("is_new").alias("is_new"))) as deduplicated:
            self._pairs.append(self._new_pairs(deduplicated, num_partitions), label)
            self._seen.add(deduplicated.filter("is_new"), label)

    def read(self) -> DataFrame:
        return self._pairs.read()

    @staticmethod
    def _by_time(readings: DataFrame) -> DataFrame:
        partitioned = readings.repartitionByRange(
            estimate_task_count(readings), "slot", *PLUG_KEY
        )
        return partitioned.sortWithinPartitions("slot")

    def _earlier_beside(self, incoming: DataFrame) -> DataFrame:
        nearby_slots = F.explode(
            F.sequence(F.col("slot") - 1, F.col("slot") + 1)
        ).alias("slot")
        slot_lookup = Lookup(
            incoming.select(*PLUG_KEY, nearby_slots).distinct(), self._SLOT
        )
        range_filter = build_range_filter(
            slot_lookup.table, "slot", HOUR // self._slot_seconds + 1
        )
        return slot_lookup.matching(self._seen.layers().filter(range_filter))

    def _new_pairs(self, readings: DataFrame, num_partitions: int) -> DataFrame:
        """Run the range join as an equi-join on plug and time slot, to reduce skew by plug."""
        candidate_slots = F.explode(F.array("slot", F.col("slot") + 1))
        load_df = filter_by_property(readings, LOAD)
        work_df = filter_by_property(readings, WORK).withColumn("slot", candidate_slots)
        load_df, work_df = (
            df.repartition(num_partitions, *self._SLOT) for df in (load_df, work_df)
        )
        return (
            load_df.select(*self._SLOT, *_prefix_columns("load"))
            .join(
                work_df.select(*self._SLOT, *_prefix_columns("work")), list(self._SLOT)
            )
            .filter(
                (F.col("load_timestamp") - F.col("work_timestamp")).between(
                    0, self._max_lead
                )
            )
            .filter(F.col("load_is_new") | F.col("work_is_new"))
        )


def _prefix_columns(prefix: str) -> list[Column]:
    return [
        F.col(name).alias(f"{prefix}_{name}")
        for name in ("timestamp", "value", "is_new")
    ]
