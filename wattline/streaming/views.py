"""Base class for incremental views."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattline.sources.feeds import Feed
from wattline.streaming.batches import for_each_batch

PLUG_COLUMNS = "house_id bigint, household_id bigint, plug_id bigint"


class IncrementalView(ABC):
    """A materialized view that a stream updates by writing only each micro-batch's changes.

    The result table, the checkpoint and any helper tables are stored in ``folder``. Restarting with
    the same folder resumes the stream, and other processes can read the table at any time. There is
    no watermark: senders replay historical data, so any cutoff would drop valid readings.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, feed: Feed, trigger_interval: str | None = None) -> StreamingQuery:
        """Consume ``feed`` every ``trigger_interval``, or until caught up if none is given."""
        return for_each_batch(
            feed, f"{self.folder}/progress", self.apply, trigger_interval
        )

    def catch_up(self, feed: Feed) -> DataFrame:
        """Process all data currently available in ``feed`` and return the result table."""
        self.start(feed).awaitTermination()
        return self.read()

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch. Must be idempotent for a given ``label``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result table."""
