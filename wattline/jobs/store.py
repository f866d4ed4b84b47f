"""Store maintenance jobs: merge messages, deduplicate, reshard and compute statistics."""

import logging

from pyspark.sql import DataFrame

from wattline.operators.duplicates import dedup_by_id
from wattline.operators.messages import bad_messages
from wattline.operators.shards import assign_shard, store_statistics
from wattline.schema import DEFAULT_SHARDS
from wattline.sources.batch_tables import content_fingerprint
from wattline.sources.reports import save_json, save_table
from wattline.sources.store import ShardStore
from wattline.streaming.ingest import Store, ingest_batch

log = logging.getLogger(__name__)


def merge_messages(messages: DataFrame, store: Store, rejects_path: str) -> None:
    """Insert readings with new ids into ``store`` and append rejected messages to ``rejects_path``.

    The batch label is a content fingerprint, so both writes are idempotent.
    """
    store.create()
    label = messages.agg(content_fingerprint(messages.columns)).first().label
    ingest_batch(messages, store, rejects_path, label)


def quarantine_messages(messages: DataFrame, output: str) -> DataFrame:
    """Overwrite the table ``output`` with the messages that fail validation."""
    return save_table(bad_messages(messages), output)


def dedup_store(store_df: DataFrame, target: ShardStore) -> int:
    """Deduplicate by id into ``target``, keeping the row from the lowest shard.

    Returns the number of rows removed.
    """
    target.fill(dedup_by_id(store_df))
    removed_count = store_df.count() - target.read().count()
    log.info("Removed %d redelivered rows.", removed_count)
    return removed_count


def reshard_store(store_df: DataFrame, target: ShardStore) -> DataFrame:
    """Reshard rows into ``target``, which may have any number of shards, without a shuffle.

    All rows are kept, with their previous shard in ``old_shard``. Rows with the same id go to the
    same shard. Returns the new store's rows with ``shard`` renamed to ``new_shard``.
    """
    resharded_df = assign_shard(
        store_df.withColumnRenamed("shard", "old_shard"), target.shards
    )
    return target.fill(resharded_df).withColumnRenamed("shard", "new_shard")


def save_statistics(
    store_df: DataFrame, output: str, shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Overwrite ``output`` with the store's statistics as one JSON document."""
    return save_json(store_statistics(store_df, shards), output)
