"""Incremental views that consume the topic directly, without waiting for store ingestion."""

import time
from abc import abstractmethod
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattline.functions.clock import MINUTE
from wattline.functions.numbers import floor_to, floor_div
from wattline.operators.energy import (
    filter_by_property,
    latest_work_per_plug,
    sum_work_per_house,
)
from wattline.operators.messages import (
    check_messages,
    deduplicate_messages,
    filter_valid_messages,
)
from wattline.operators.presence import (
    latest_plausible_time,
    merge_periods,
    aggregate_time_buckets,
    find_inactivity_gaps,
)
from wattline.operators.series import MAX_GAP_SECONDS
from wattline.plans.lookups import Lookup, salt
from wattline.plans.pruning import drop_null_rows
from wattline.plans.quantiles import rank_values, value_at_rank
from wattline.schema import LOAD, PLUG_KEY
from wattline.session import cached
from wattline.sources.batch_tables import AppendTable, LayeredTable
from wattline.sources.feeds import Feed
from wattline.sources.known_ids import KnownIds
from wattline.streaming.batches import for_each_batch
from wattline.streaming.views import PLUG_COLUMNS, IncrementalView

# Number of recent messages used to estimate the current time.
CLOCK_SAMPLE_SIZE = 101


class DeduplicatedView(IncrementalView):
    """Base view that deduplicates by id, keeping the first valid message as the store does."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._seen = KnownIds(spark, f"{folder}/seen_ids")

    def apply(self, batch: DataFrame, label: str) -> None:
        if self._seen.has_batch(label):
            return
        with (
            cached(check_messages(batch).drop("payload")) as checked,
            cached(self._seen.unknown(deduplicate_messages(checked))) as accepted,
        ):
            self.apply_arrivals(checked, accepted, label)
            self._seen.add(accepted, label)

    @abstractmethod
    def apply_arrivals(
        self, checked: DataFrame, accepted: DataFrame, label: str
    ) -> None:
        """Write one batch, given all its messages with validation results and its new readings."""


class AverageLoadView(DeduplicatedView):
    """Count and mean of load values per plug."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            f"{PLUG_COLUMNS}, readings bigint, load_sum double, average_load double"
        )
        self._plugs = LayeredTable(spark, f"{folder}/result", schema, self._add_up)

    def apply_arrivals(
        self, checked: DataFrame, accepted: DataFrame, label: str
    ) -> None:
        loads = filter_by_property(accepted, LOAD).select(
            *PLUG_KEY,
            F.col("value").isNotNull().cast("bigint").alias("readings"),
            F.col("value").cast("double").alias("load_sum"),
        )
        self._plugs.add(loads, label)

    def read(self) -> DataFrame:
        return self._plugs.read().drop("load_sum")

    @staticmethod
    def _add_up(partial_aggs: DataFrame) -> DataFrame:
        return (
            partial_aggs.groupBy(*PLUG_KEY)
            .agg(
                F.sum("readings").alias("readings"), F.sum("load_sum").alias("load_sum")
            )
            .withColumn("average_load", F.try_divide("load_sum", "readings"))
        )


class TotalWorkView(DeduplicatedView):
    """Total work per house: the sum of each plug's maximum counter value."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        plug_schema = f"{PLUG_COLUMNS}, latest_work float"
        house_schema = "house_id bigint, total_work double, version bigint"
        self._plugs = LayeredTable(
            spark, f"{folder}/plugs", plug_schema, self._greatest
        )
        self._houses = LayeredTable(
            spark, f"{folder}/result", house_schema, self._newest
        )

    def apply_arrivals(
        self, checked: DataFrame, accepted: DataFrame, label: str
    ) -> None:
        latest_work = latest_work_per_plug(accepted)
        self._plugs.add(latest_work, label)
        affected_houses = Lookup(
            latest_work.select("house_id").distinct(), ["house_id"]
        )
        totals = sum_work_per_house(
            self._greatest(affected_houses.matching(self._plugs.layers()))
        )
        self._houses.add(
            totals.withColumn("version", F.lit(self._houses.batch_count())), label
        )

    def read(self) -> DataFrame:
        return self._houses.read().drop("version")

    @staticmethod
    def _greatest(partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy(*PLUG_KEY).agg(
            F.max("latest_work").alias("latest_work")
        )

    @staticmethod
    def _newest(totals: DataFrame) -> DataFrame:
        return totals.groupBy("house_id").agg(
            F.max_by("total_work", "version").alias("total_work"),
            F.max("version").alias("version"),
        )


class IngestMonitorView(DeduplicatedView):
    """Counts of received, accepted, resent and invalid messages per minute of ``sent_at``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        count_columns = (
            "received bigint, accepted bigint, resent bigint, invalid bigint"
        )
        schema = f"minute_start bigint, {count_columns}"
        self._minutes = LayeredTable(spark, f"{folder}/result", schema, self._add_up)

    def apply_arrivals(
        self, checked: DataFrame, accepted: DataFrame, label: str
    ) -> None:
        minute_start = floor_to(F.unix_seconds("sent_at"), MINUTE).alias("minute_start")
        invalid_flag = F.col("reason").isNotNull().cast("int").alias("invalid")
        received_rows = checked.select(
            minute_start, F.lit(1).alias("received"), invalid_flag
        )
        accepted_rows = accepted.select(minute_start, F.lit(1).alias("accepted"))
        self._minutes.add(
            received_rows.unionByName(accepted_rows, allowMissingColumns=True), label
        )

    def read(self) -> DataFrame:
        return self._minutes.read()

    @staticmethod
    def _add_up(partial_aggs: DataFrame) -> DataFrame:
        sums = (
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("received", "accepted", "invalid")
        )
        resent = F.col("received") - F.col("accepted") - F.col("invalid")
        return (
            partial_aggs.groupBy("minute_start").agg(*sums).withColumn("resent", resent)
        )


def compute_load_thresholds(history: DataFrame, percentile: int = 99) -> DataFrame:
    """Compute the nearest-rank ``percentile`` of each plug's load values."""
    loads = drop_null_rows(filter_by_property(history, LOAD), *PLUG_KEY)
    rank = floor_div(F.col("group_size") * percentile + 99, 100) - 1
    ranked = rank_values(loads, PLUG_KEY, "value")
    return ranked.groupBy(*PLUG_KEY).agg(value_at_rank(rank).alias("usual_limit"))


class LoadAlertView(DeduplicatedView):
    """One alert for each load reading above its plug's threshold.

    Thresholds are computed from ``history`` on the first batch and persisted in ``folder``, so a
    batch replayed after a restart raises the same alerts. After that, ``history`` is not needed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, history: DataFrame | None = None
    ) -> None:
        super().__init__(spark, folder)
        self._history = history
        schema = f"id bigint, {PLUG_COLUMNS}, timestamp bigint, value float, usual_limit float"
        self._alerts = AppendTable(spark, f"{folder}/result", schema)

    def apply_arrivals(
        self, checked: DataFrame, accepted: DataFrame, label: str
    ) -> None:
        loads = self._limits.attach(filter_by_property(accepted, LOAD), salt("id"))
        self._alerts.append(loads.filter(F.col("value") > F.col("usual_limit")), label)

    def read(self) -> DataFrame:
        return self._alerts.read()

    @cached_property
    def _limits(self) -> Lookup:
        schema = f"{PLUG_COLUMNS}, usual_limit float"
        thresholds = AppendTable(self.spark, f"{self.folder}/limits", schema)
        if not thresholds.location.children():
            if self._history is None:
                raise ValueError(
                    "The first start needs stored readings to learn the limits from."
                )
            thresholds.append(compute_load_thresholds(self._history), "history")
        return Lookup(thresholds.read(), PLUG_KEY)


class SilentPlugView(IncrementalView):
    """One warning for each gap of more than ``max_silence`` seconds in a plug's valid messages.

    Event time comes from ``sent_at``, since a plug's own clock may be badly skewed. The current
    time is the `latest_plausible_time` of recent messages, which is robust to one sender's clock
    skew. While the view runs continuously, that time also advances with the wall clock, so a
    stalled topic raises warnings.

    A warning is open until it has a ``cleared_at``. If a late message shows that the plug was
    active, the warning is retracted. Use the `notices` log for paging.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_silence: int = MAX_GAP_SECONDS
    ) -> None:
        super().__init__(spark, folder)
        self._max_silence = max_silence
        self._is_live = False
        period_schema = (
            f"{PLUG_COLUMNS}, period_start bigint, period_end bigint, readings bigint"
        )
        plug_schema = f"{PLUG_COLUMNS}, last_heard bigint, message_offset bigint"
        notice_schema = (
            f"{PLUG_COLUMNS}, last_heard bigint, is_silent boolean, noticed_at bigint"
        )
        merge = partial(merge_periods, by=PLUG_KEY, max_gap=max_silence)
        self._periods = LayeredTable(spark, f"{folder}/periods", period_schema, merge)
        self._plugs = LayeredTable(spark, f"{folder}/plugs", plug_schema, self._latest)
        self._notices = AppendTable(spark, f"{folder}/notices", notice_schema)

    def start(self, feed: Feed, trigger_interval: str | None = None) -> StreamingQuery:
        self._is_live, checkpoint_dir = (
            trigger_interval is not None,
            f"{self.folder}/progress",
        )
        return for_each_batch(
            feed, checkpoint_dir, self.apply, trigger_interval, even_when_idle=True
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        messages = drop_null_rows(
            filter_valid_messages(check_messages(batch)), *PLUG_KEY
        )
        sent_time = F.unix_seconds("sent_at").alias("last_heard")
        previous_state = self._plugs.note()
        wall_time = int(time.time())
        elapsed = (
            wall_time - previous_state["wall_time"]
            if previous_state and self._is_live
            else 0
        )
        with cached(
            messages.select(*PLUG_KEY, sent_time, "message_offset")
        ) as activity:
            latest_rows = activity.orderBy(F.desc("message_offset")).take(
                CLOCK_SAMPLE_SIZE
            )
            if not latest_rows and not elapsed:
                return
            advanced_samples = (
                sample + elapsed for sample in previous_state.get("clocks", [])
            )
            clock_samples = [
                *(row.last_heard for row in latest_rows),
                *advanced_samples,
            ][:CLOCK_SAMPLE_SIZE]
            now = latest_plausible_time(clock_samples, max_step=self._max_silence // 2)
            partial_periods = aggregate_time_buckets(
                activity, PLUG_KEY, F.col("last_heard"), self._max_silence
            )
            self._periods.add(partial_periods, label)
            self._notices.append(
                self._changes(activity, previous_state.get("now", now), now), label
            )
            self._plugs.add(
                activity, label, clocks=clock_samples, now=now, wall_time=wall_time
            )

    def read(self) -> DataFrame:
        now = self._plugs.note().get("now", 0)
        periods = self._periods.read().filter(
            F.col("period_start") <= now + self._max_silence
        )
        return find_inactivity_gaps(periods, PLUG_KEY, self._max_silence, now)

    def notices(self) -> DataFrame:
        """Return one row per status change a batch detected: a plug went silent or recovered.

        A plug that recovered but timed out again before its batch ran gets both rows.
        """
        return self._notices.read()

    def _changes(self, activity: DataFrame, previous_time: int, now: int) -> DataFrame:
        known_plugs = self._plugs.read().withColumn(
            "due", F.col("last_heard") + self._max_silence
        )
        was_silent = F.coalesce(F.col("due") < previous_time, F.lit(False))
        is_silent = F.col("last_heard") + self._max_silence < now
        is_same_gap = was_silent & is_silent & (F.col("last_heard") <= F.col("due"))
        transitions = F.array_compact(
            F.array(F.when(was_silent, False), F.when(is_silent, True))
        )
        return (
            known_plugs.unionByName(activity, allowMissingColumns=True)
            .groupBy(*PLUG_KEY)
            .agg(
                F.max("due").alias("due"),
                F.max_by("last_heard", "message_offset").alias("last_heard"),
            )
            .filter(~is_same_gap)
            .withColumn("is_silent", F.explode(transitions))
            .withColumn("noticed_at", F.lit(now).cast("bigint"))
        )

    @staticmethod
    def _latest(activity: DataFrame) -> DataFrame:
        return activity.groupBy(*PLUG_KEY).agg(
            F.max_by("last_heard", "message_offset").alias("last_heard"),
            F.max("message_offset").alias("message_offset"),
        )
