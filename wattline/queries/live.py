"""Streaming queries that process a stored table in micro-batches and return the final result."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.clock import MINUTE
from wattline.queries.shared_sql import (
    COMPLETE_READINGS_CTE,
    KNOWN_LOADS_CTE,
    MESSAGES_CTE,
    PLUG_KEY_SQL,
)
from wattline.schema import READING_SCHEMA
from wattline.session import new_scratch_path
from wattline.sources.feeds import Feed
from wattline.sources.tables import (
    open_message_topic,
    open_reading_store,
    stored_readings,
)
from wattline.sources.topics import FolderTopic
from wattline.streaming import message_views, reading_views, replay

_ALERT_GAP_SECONDS = 30 * MINUTE


def paced_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay stored readings to a topic, at most a quarter per batch, and decode the messages."""
    readings = stored_readings(spark, folder)
    work_dir = new_scratch_path(spark, "replay")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    batch_size = max(math.ceil(readings.count() / 4), 1)
    replay.replay_throttled(
        readings, topic, replay.Pace(work_dir, batch_size=batch_size)
    )
    decoded = F.inline(F.array(F.from_json("payload", READING_SCHEMA)))
    return topic.read().select(decoded, F.col("segment_no").alias("batch_no"))


def stream_average_load_per_plug(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute the average load per plug from the message topic."""
    view = message_views.AverageLoadView(
        spark, new_scratch_path(spark, "live-average-load")
    )
    return view.catch_up(_message_stream(spark, folder))


STREAM_AVERAGE_LOAD_PER_PLUG_SQL = f"""
    WITH {MESSAGES_CTE}
    SELECT {PLUG_KEY_SQL}, count(value) AS readings, avg(value::DOUBLE) AS average_load
    FROM first_valid WHERE property = 1 GROUP BY ALL"""


def stream_total_work_per_house(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute the total work per house from the message topic."""
    view = message_views.TotalWorkView(
        spark, new_scratch_path(spark, "live-total-work")
    )
    return view.catch_up(_message_stream(spark, folder))


STREAM_TOTAL_WORK_PER_HOUSE_SQL = f"""
    WITH {MESSAGES_CTE}
    SELECT house_id, sum(work::DOUBLE) AS total_work
    FROM (SELECT {PLUG_KEY_SQL}, max(value) AS work FROM first_valid WHERE property = 0 GROUP BY ALL)
    GROUP BY ALL"""


def stream_ingest_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count received, accepted, duplicate and invalid messages per minute."""
    view = message_views.IngestMonitorView(
        spark, new_scratch_path(spark, "live-monitor")
    )
    return view.catch_up(_message_stream(spark, folder))


STREAM_INGEST_MONITOR_SQL = f"""
    WITH {MESSAGES_CTE}
    SELECT floor(epoch(sent_at) / 60)::BIGINT * 60 AS minute_start, count(*) AS received,
           count(*) FILTER (is_first) AS accepted,
           count(*) FILTER (reason IS NULL AND NOT is_first) AS resent, count(reason) AS invalid
    FROM (SELECT *, message_offset IN (SELECT message_offset FROM first_valid) AS is_first
          FROM checked)
    GROUP BY ALL"""


def stream_load_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each incoming load above its plug's historical 99th percentile."""
    history = stored_readings(spark, folder)
    view = message_views.LoadAlertView(
        spark, new_scratch_path(spark, "live-alerts"), history
    )
    return view.catch_up(_message_stream(spark, folder))


STREAM_LOAD_ALERTS_SQL = f"""
    WITH {MESSAGES_CTE}, {KNOWN_LOADS_CTE}, limits AS (
        SELECT {PLUG_KEY_SQL}, list(value ORDER BY value)[(99 * count(*) + 99) // 100] AS usual_limit
        FROM known_loads GROUP BY {PLUG_KEY_SQL})
    SELECT id, {PLUG_KEY_SQL}, timestamp, value, usual_limit
    FROM first_valid JOIN limits USING ({PLUG_KEY_SQL}) WHERE property = 1 AND value > usual_limit"""


def stream_silent_plug_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raise an alert when a plug stops reporting for 30 minutes; clear it when it resumes."""
    work_dir = new_scratch_path(spark, "live-silences")
    view = message_views.SilentPlugView(spark, work_dir, max_silence=_ALERT_GAP_SECONDS)
    return view.catch_up(_message_stream(spark, folder))


STREAM_SILENT_PLUG_ALERTS_SQL = f"""
    WITH {MESSAGES_CTE}, sent AS (
        SELECT {PLUG_KEY_SQL}, floor(epoch(sent_at))::BIGINT AS last_heard, message_offset FROM checked
        WHERE reason IS NULL AND house_id + household_id + plug_id IS NOT NULL),
    clocks AS (
        SELECT last_heard AS t FROM sent
        ORDER BY message_offset DESC LIMIT {message_views.CLOCK_SAMPLE_SIZE}),
    present AS (
        SELECT t FROM clocks
        QUALIFY t >= quantile_disc(t, 0.5) OVER ()
            AND coalesce(lead(t) OVER (ORDER BY t) - t > {_ALERT_GAP_SECONDS // 2}, true)
        ORDER BY t LIMIT 1)
    SELECT *, last_heard + {_ALERT_GAP_SECONDS} AS raised_at,
           CASE WHEN lead(last_heard) OVER plug <= (FROM present) + {_ALERT_GAP_SECONDS}
                THEN lead(last_heard) OVER plug END AS cleared_at
    FROM (SELECT DISTINCT {PLUG_KEY_SQL}, last_heard FROM sent)
    WINDOW plug AS (PARTITION BY {PLUG_KEY_SQL} ORDER BY last_heard)
    QUALIFY raised_at < least(cleared_at, (FROM present))"""


def stream_sliding_house_load(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate load readings per house over one-hour windows that slide every 15 minutes."""
    view = reading_views.SlidingHouseLoadView(
        spark, new_scratch_path(spark, "live-windows")
    )
    return view.catch_up(_reading_stream(spark, folder))


STREAM_SLIDING_HOUSE_LOAD_SQL = f"""
    WITH {KNOWN_LOADS_CTE}
    SELECT house_id, window_start, count(*) AS readings, avg(value::DOUBLE) AS mean_load,
           max(value) AS peak_load
    FROM (SELECT *, (timestamp // 900 - unnest(range(4))) * 900 AS window_start FROM known_loads)
    WHERE house_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL"""


def stream_current_plug_state(spark: SparkSession, folder: str) -> DataFrame:
    """Track each plug's latest load and work readings; late data never overwrites newer state."""
    view = reading_views.PlugStateView(
        spark, new_scratch_path(spark, "live-plug-state")
    )
    return view.catch_up(_reading_stream(spark, folder))


STREAM_CURRENT_PLUG_STATE_SQL = f"""
    WITH {COMPLETE_READINGS_CTE}
    SELECT {PLUG_KEY_SQL}, max(timestamp) FILTER (property = 1) AS load_timestamp,
           max(value) FILTER (property = 1) AS load_value,
           max(timestamp) FILTER (property = 0) AS work_timestamp,
           max(value) FILTER (property = 0) AS work_value
    FROM (SELECT * FROM complete
          QUALIFY timestamp = max(timestamp) OVER (PARTITION BY {PLUG_KEY_SQL}, property))
    GROUP BY ALL"""


def stream_house_online_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each house's readings into online periods; gaps between them are outages."""
    view = reading_views.OnlinePeriodView(
        spark, new_scratch_path(spark, "live-periods")
    )
    return view.catch_up(_reading_stream(spark, folder))


STREAM_HOUSE_ONLINE_PERIODS_SQL = """
    SELECT house_id, min(timestamp) AS period_start, max(timestamp) AS period_end,
           count(*) AS readings
    FROM (SELECT *, count(*) FILTER (pause > 7200)
                        OVER (PARTITION BY house_id ORDER BY timestamp) AS period
          FROM (SELECT house_id, timestamp, timestamp - lag(timestamp)
                           OVER (PARTITION BY house_id ORDER BY timestamp) AS pause
                FROM shard_readings WHERE house_id IS NOT NULL AND timestamp IS NOT NULL))
    GROUP BY house_id, period"""


def stream_load_work_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Join each load reading to the same plug's work readings from the preceding minute."""
    view = reading_views.LoadWorkPairView(spark, new_scratch_path(spark, "live-pairs"))
    return view.catch_up(_reading_stream(spark, folder))


STREAM_LOAD_WORK_PAIRS_SQL = f"""
    WITH {COMPLETE_READINGS_CTE}
    SELECT DISTINCT {PLUG_KEY_SQL}, l.timestamp AS load_timestamp, l.value AS load_value,
           w.timestamp AS work_timestamp, w.value AS work_value
    FROM complete l JOIN complete w USING ({PLUG_KEY_SQL})
    WHERE l.property = 1 AND w.property = 0
      AND w.timestamp BETWEEN l.timestamp - 60 AND l.timestamp"""


def _message_stream(spark: SparkSession, folder: str) -> Feed:
    return open_message_topic(spark, folder).subscribe()


def _reading_stream(spark: SparkSession, folder: str) -> Feed:
    store = open_reading_store(spark, folder)
    store.location.require("The store")
    return store.follow()
