"""Rate-limited message publishing, to protect, backfill or load-test consumers."""

import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wattline.operators.messages import encode_messages
from wattline.sources.topics import FolderTopic, Topic
from wattline.streaming.batches import for_each_batch

DEFAULT_PAUSE_SECONDS = 0.2

_INITIAL_LABEL = "readings"


class Pace(NamedTuple):
    """Maximum messages per batch, pause between batches, and the ``folder`` to resume from."""

    folder: str
    batch_size: int
    pause_seconds: float = DEFAULT_PAUSE_SECONDS


def send_throttled(
    payloads: DataFrame, label: str, topic: Topic, throttle: Pace
) -> int:
    """Publish ``payloads`` to ``topic`` in their current order and return the message count.

    Payloads are staged in ``throttle.folder`` under ``label``. A restart with the same folder and
    label resumes where it stopped, even with a different rate limit.
    """
    backlog = _open_backlog_topic(payloads.sparkSession, throttle)
    backlog_feed = backlog.subscribe(throttle.batch_size, relay=True)
    total = backlog.publish(payloads, label)

    def publish_batch(batch: DataFrame, batch_label: str) -> None:
        topic.publish(
            batch.select("payload", "message_offset"), batch_label, "message_offset"
        )
        time.sleep(throttle.pause_seconds)

    for_each_batch(
        backlog_feed, f"{throttle.folder}/progress", publish_batch
    ).awaitTermination()
    return total


def replay_throttled(readings: DataFrame, topic: Topic, throttle: Pace) -> int:
    """Publish each reading as one message and return the number of readings.

    A restart resumes where it stopped and also publishes any readings added since.
    """
    payloads = encode_messages(readings)
    backlog = _open_backlog_topic(readings.sparkSession, throttle)
    if not backlog.location.exists():
        return send_throttled(payloads, _INITIAL_LABEL, topic, throttle)
    queued = backlog.read().select("payload")
    total = readings.count()
    # The store is append-only. An unchanged count gives a label that was already published, so the
    # exceptAll is never evaluated.
    label = _INITIAL_LABEL if queued.count() == total else f"readings-{total}"
    send_throttled(payloads.exceptAll(queued), label, topic, throttle)
    return total


def _open_backlog_topic(spark: SparkSession, throttle: Pace) -> FolderTopic:
    return FolderTopic(spark, f"{throttle.folder}/backlog")
