"""Remove passages that also occur in an earlier document, using adjacent sorted suffixes.

A whole corpus is too large to suffix-sort on one machine, so it is partitioned into collections of
short fragments such that identical byte windows always land in the same collection:

1. Partition documents into bundles of a few megabytes and report each bundle's `anchors`.
2. Group anchors by hash. If an anchor occurs in only one document, skip all its windows. Otherwise
   assign it a route (a shuffle key) based on its first occurrence, so anchors in a copied passage
   mostly share routes. Windows of a hot anchor are routed individually, by their own hash.
3. In each bundle, extract one fragment for every run of windows with the same route.
4. Group the fragments of many routes into a collection and sort its suffixes with `collection_bwt`.
   Adjacent suffixes with a long enough common prefix start with identical windows; mark all but
   the earliest.
5. Shuffle the marked spans back to their bundles and remove them.

Hashes are only used for partitioning; matches always compare bytes. Fragments are deduplicated
before the shuffle and again before the sort, so a large group of duplicates causes no task skew.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattline.llm.anchors import (
    MIN_WINDOW,
    AnchorRuns,
    find_anchor_runs,
    hash_substrings,
)
from wattline.llm.arrays import (
    Strings,
    dense_ids,
    first_occurrences,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_starts,
    encode_with_newlines,
)
from wattline.llm.collection_bwt import MAX_PREFIX, sort_suffixes
from wattline.llm.columns import document_id, document_text, repeat_rows
from wattline.plans.lookups import salt
from wattline.session import (
    get_checkpoint_folder,
    register_module_by_value,
    get_shuffle_partitions,
)

register_module_by_value(__name__)

_ROW_BYTES = 64
# Sort cost per window is lowest when fragments are about twice the window length.
_ROUTE_BYTES = 48
_MAX_FRAGMENT_WINDOWS = 80
_FRAGMENTS_PER_BATCH = 2**15
_UNSHARED, _CROWDED, _FIRST_ROUTE = 0, 1, 2
_MAX_DOC_ID = 2**63 - 1

_PART = pa.int32()
_LONG = pa.int64()
_BYTES = pa.binary()
_REPORTS_SCHEMA = pa.schema(
    {
        "bundle": _PART,
        "bucket": _PART,
        "hashes": _BYTES,
        "places": _BYTES,
        "documents": _BYTES,
    }
)
_ROUTES_SCHEMA = pa.schema({"bundle": _PART, "bucket": _PART, "routes": _BYTES})
_MARKS_SCHEMA = pa.schema({"bundle": _PART, "start": _LONG, "end": _LONG})
_FRAGMENTS_SCHEMA = pa.schema(
    [*_MARKS_SCHEMA, ("route", _LONG), ("doc_id", _LONG), ("content", _BYTES)]
)
_SPANS_TYPE = pa.list_(pa.struct({"start": _LONG, "end": _LONG}))
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": _LONG,
        "n_bytes": _LONG,
        "removed": _SPANS_TYPE,
        "kept_bytes": _BYTES,
        "copies": _LONG,
    }
)


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 50,
    bundle_bytes: int = 4 * 1024 * 1024,
    crowd: int = 100_000,
) -> DataFrame:
    """Remove every window of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Returns ``doc_id``, the UTF-8 text length ``n_bytes``, the maximal ``removed`` spans (``start``
    and exclusive ``end``) and ``kept_bytes``. A removal may split a multi-byte character.

    Matches are computed on the original input and never cross document boundaries. Repeats within
    a text, or between rows with the same id, are not removed. A null id is treated as the largest
    bigint, and a null text as empty. Neither ``bundle_bytes`` nor ``crowd`` (the document count
    above which an anchor is a hot key) affects the result. Executors must be able to open
    ``spark.checkpoint.dir`` with PyArrow.
    """
    if not MIN_WINDOW <= min_bytes <= MAX_PREFIX:
        raise ValueError(
            f"A passage must be {MIN_WINDOW} to {MAX_PREFIX} bytes, not {min_bytes}."
        )
    texts = documents.select(
        document_id(), document_text().cast("binary").alias("text")
    )
    total_bytes = texts.agg(F.sum(F.length("text") + _ROW_BYTES)).first()[0] or 0
    num_partitions = total_bytes // bundle_bytes + 1
    config = _SearchConfig(
        min_bytes, num_partitions, crowd, get_checkpoint_folder(documents.sparkSession)
    )
    num_tasks = min(num_partitions, get_shuffle_partitions(documents.sparkSession))

    def group_by_partition(df: DataFrame, partition_col: str) -> GroupedData:
        """Assign groups to tasks round-robin. Hashing would give some tasks several times as many."""
        return df.repartitionById(num_tasks, partition_col).groupBy(partition_col)

    # The texts are shuffled once; Spark reuses that exchange for all three passes over them.
    bundles = (
        texts.withColumn(
            "bundle", salt("doc_id", "text", buckets=num_partitions).cast("int")
        )
        .repartitionById(num_tasks, "bundle")
        .groupBy("bundle", "doc_id", "text")
        .agg(F.count("*").alias("copies"))
        .groupBy("bundle")
    )
    reports = bundles.applyInArrow(
        lambda table: _report_anchors(config, table), from_arrow_schema(_REPORTS_SCHEMA)
    )
    routes = group_by_partition(reports, "bucket").applyInArrow(
        lambda table: _assign_routes(config, table), from_arrow_schema(_ROUTES_SCHEMA)
    )
    fragments = bundles.cogroup(group_by_partition(routes, "bundle")).applyInArrow(
        lambda table, route_table: _extract_fragments(config, table, route_table),
        from_arrow_schema(_FRAGMENTS_SCHEMA),
    )
    keyed_fragments = fragments.withColumn(
        "collection", salt("route", buckets=num_partitions).cast("int")
    )
    marks = group_by_partition(keyed_fragments, "collection").applyInArrow(
        lambda table: _mark_duplicate_spans(config, table),
        from_arrow_schema(_MARKS_SCHEMA),
    )
    cleaned = bundles.cogroup(group_by_partition(marks, "bundle")).applyInArrow(
        _remove_marked_spans, from_arrow_schema(_CLEANED_SCHEMA)
    )
    return repeat_rows(cleaned, "copies")


class _Bundle(NamedTuple):
    """A bundle's texts and anchors, computed deterministically.

    ``anchor`` holds the dense anchor id of each run. ``sent`` lists the distinct anchors in the
    order they are reported, and ``bucket`` holds their target buckets.
    """

    number: int
    doc_ids: np.ndarray
    texts: Strings
    runs: AnchorRuns
    anchor: np.ndarray
    sent: np.ndarray
    bucket: np.ndarray

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return offsets_to_run_ids(np.searchsorted(positions, self.texts.offsets))


class _SearchConfig(NamedTuple):
    """Task settings. ``parts`` is the partition count for bundles, buckets and collections."""

    window: int
    parts: int
    crowd: int
    folder: str


def _report_anchors(config: _SearchConfig, documents: pa.Table) -> pa.Table:
    """Return the hash, first position and document count of each distinct anchor."""
    bundle = _read_bundle(config, documents)
    first_run = np.flatnonzero(first_occurrences(bundle.anchor))[bundle.sent]
    pair_ids = dense_ids(
        bundle.anchor * len(documents) + bundle.text_at(bundle.runs.start)
    )
    doc_counts = np.bincount(bundle.anchor[first_occurrences(pair_ids)])[bundle.sent]
    block_ids = bundle.runs.position[first_run] // _ROUTE_BYTES
    bucket_starts = run_starts(bundle.bucket)
    columns = [
        np.full(len(bucket_starts), bundle.number),
        bundle.bucket[bucket_starts],
        _pack_arrays(bundle.runs.hash[first_run].astype(np.uint32), bucket_starts),
        _pack_arrays(block_ids.astype(np.uint16), bucket_starts),
        _pack_arrays(doc_counts.astype(np.uint32), bucket_starts),
    ]
    return pa.table(columns, schema=_REPORTS_SCHEMA)


def _assign_routes(config: _SearchConfig, reports: pa.Table) -> pa.Table:
    """Assign a route to each anchor in every report."""
    reports = reports.sort_by("bundle")
    hashes, offsets = _unpack_arrays(reports["hashes"], np.uint32)
    anchor_ids = dense_ids(hashes)
    doc_counts = np.bincount(
        anchor_ids, _unpack_arrays(reports["documents"], np.uint32)[0]
    )
    is_first = first_occurrences(anchor_ids)
    first_location = (
        reports["bundle"].cast(_LONG).to_numpy()[offsets_to_run_ids(offsets)[is_first]]
        << 16
    )
    first_location |= _unpack_arrays(reports["places"], np.uint16)[0][is_first]
    routes = np.select(
        [doc_counts == 1, doc_counts > config.crowd],
        [_UNSHARED, _CROWDED],
        _FIRST_ROUTE + first_location,
    )
    packed_routes = _pack_arrays(routes[anchor_ids], offsets[:-1])
    return pa.table(
        [reports["bundle"], reports["bucket"], packed_routes], schema=_ROUTES_SCHEMA
    )


def _extract_fragments(
    config: _SearchConfig, documents: pa.Table, route_table: pa.Table
) -> pa.Table:
    """Extract a bundle's fragments. Duplicates of an earlier document's fragment get null content."""
    bundle = _read_bundle(config, documents)
    routes = np.empty(len(bundle.sent), np.int64)
    routes[bundle.sent] = _unpack_arrays(
        route_table.sort_by("bucket")["routes"], np.int64
    )[0]
    ranges = _compute_fragment_ranges(config, bundle, routes[bundle.anchor])

    tables = [_FRAGMENTS_SCHEMA.empty_table()]
    for batch_start in range(0, ranges.shape[1], _FRAGMENTS_PER_BATCH):
        start, end, route = ranges[:, batch_start : batch_start + _FRAGMENTS_PER_BATCH]
        lengths = end - start
        doc_ids = bundle.doc_ids[bundle.text_at(start)]
        content = Strings(
            bundle.texts.data[concat_ranges(start, lengths)],
            lengths_to_offsets(lengths),
        )
        content_ids = dense_ids(content.to_arrow())
        is_duplicate = doc_ids > _min_per_group(doc_ids, content_ids)[content_ids]
        bundle_ids = np.full(len(start), bundle.number)
        columns = [bundle_ids, start, end, route, doc_ids, content.to_arrow()]
        tables.append(pa.table(columns, schema=_FRAGMENTS_SCHEMA).filter(~is_duplicate))

        start, end = _merge_intervals(start[is_duplicate], end[is_duplicate])
        nulls = [pa.nulls(len(start))] * 2
        columns = [
            np.full(len(start), bundle.number),
            start,
            end,
            start + bundle.number,
            *nulls,
        ]
        tables.append(pa.table(columns, schema=_FRAGMENTS_SCHEMA))
    return pa.concat_tables(tables)


def _mark_duplicate_spans(config: _SearchConfig, collection: pa.Table) -> pa.Table:
    """Return the byte spans to remove from the fragments of one collection."""
    is_known_duplicate = collection["content"].is_null()
    marks = [
        collection.filter(is_known_duplicate)
        .select(_MARKS_SCHEMA.names)
        .cast(_MARKS_SCHEMA)
    ]
    fragments = collection.filter(pc.invert(is_known_duplicate))
    if len(fragments):
        content_ids = dense_ids(fragments["content"].combine_chunks())
        doc_ids = fragments["doc_id"].to_numpy()
        min_doc_ids = _min_per_group(doc_ids, content_ids)
        is_duplicate = doc_ids > min_doc_ids[content_ids]
        marks.append(
            fragments.filter(is_duplicate)
            .select(_MARKS_SCHEMA.names)
            .cast(_MARKS_SCHEMA)
        )

        matches = _find_duplicate_windows(
            config, fragments.filter(first_occurrences(content_ids)), min_doc_ids
        )
        locations = fragments.select(["bundle", "start"]).append_column(
            "same", [content_ids]
        )
        matches = locations.filter(~is_duplicate).join(
            matches, "same", join_type="inner", use_threads=False
        )
        start, end = (
            pc.add(matches["start"], matches[offset_col])
            for offset_col in ("from", "to")
        )
        marks.append(pa.table([matches["bundle"], start, end], schema=_MARKS_SCHEMA))
    return pa.concat_tables(marks)


def _find_duplicate_windows(
    config: _SearchConfig, fragments: pa.Table, doc_ids: np.ndarray
) -> pa.Table:
    """Find runs of windows in distinct fragments that also occur under a smaller document id."""
    route_ids = dense_ids(fragments["route"].to_numpy())
    # The only fragment on a route cannot share a window with another fragment.
    candidates = np.flatnonzero(np.bincount(route_ids)[route_ids] > 1)
    strings = Strings.from_arrow(fragments["content"].take(candidates))
    window_starts = np.zeros(0, np.int64)
    if len(candidates):
        suffix_order = sort_suffixes(strings, config.window, config.folder)
        window_ids = np.cumsum(suffix_order.common < config.window, dtype=np.uint32)[
            suffix_order.rank
        ]
        window_doc_ids = np.repeat(doc_ids[candidates], strings.lengths)
        window_starts = np.flatnonzero(
            window_doc_ids > _min_per_group(window_doc_ids, window_ids)[window_ids]
        )
    start, end = _merge_intervals(window_starts, window_starts + 1)
    string_ids = np.searchsorted(strings.offsets, start, "right") - 1
    base = strings.offsets[string_ids]
    return pa.table(
        {
            "same": candidates[string_ids],
            "from": start - base,
            "to": end - base + config.window - 1,
        }
    )


def _read_bundle(config: _SearchConfig, documents: pa.Table) -> _Bundle:
    documents, texts = _sort_bundle(documents)
    runs = find_anchor_runs(texts, config.window)
    anchor_ids = dense_ids(runs.hash)
    buckets = (runs.hash[first_occurrences(anchor_ids)] >> 32) * np.uint64(
        config.parts
    ) >> 32
    report_order = np.argsort(
        buckets.astype(np.min_scalar_type(config.parts)), kind="stable"
    )
    doc_ids = documents["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
    bundle_id = documents["bundle"][0].as_py()
    return _Bundle(
        bundle_id,
        doc_ids,
        texts,
        runs,
        anchor_ids,
        report_order,
        buckets[report_order].astype(np.int64),
    )


def _compute_fragment_ranges(
    config: _SearchConfig, bundle: _Bundle, routes: np.ndarray
) -> np.ndarray:
    """Return the start, end and route of each fragment, in text order, given each run's route."""
    is_shared = routes != _UNSHARED
    start = bundle.runs.start[is_shared]
    window_counts = bundle.runs.windows[is_shared]
    routes = routes[is_shared]
    skipped = start - lengths_to_offsets(window_counts)[:-1]
    group_starts = np.union1d(run_starts(routes), run_starts(skipped))
    start = start[group_starts]
    window_counts = np.add.reduceat(window_counts, group_starts)
    routes = routes[group_starts]

    step = np.where(routes == _CROWDED, 1, _MAX_FRAGMENT_WINDOWS)
    fragment_counts = -(-window_counts // step)
    group_ids = offsets_to_run_ids(lengths_to_offsets(fragment_counts))
    fragment_start = (
        start[group_ids]
        + concat_ranges(np.zeros_like(fragment_counts), fragment_counts)
        * step[group_ids]
    )
    fragment_end = (
        np.minimum(fragment_start + step[group_ids], (start + window_counts)[group_ids])
        + config.window
        - 1
    )
    routes, is_hot = routes[group_ids], routes[group_ids] == _CROWDED
    routes[is_hot] = hash_substrings(
        bundle.texts.data, fragment_start[is_hot], config.window
    ).view(np.int64)
    return np.stack([fragment_start, fragment_end, routes])


def _remove_marked_spans(documents: pa.Table, marks: pa.Table) -> pa.Table:
    documents, texts = _sort_bundle(documents)
    start, end = _merge_intervals(marks["start"].to_numpy(), marks["end"].to_numpy())
    bounds = np.searchsorted(start, texts.offsets)
    base = texts.offsets[offsets_to_run_ids(bounds)]
    spans = pa.StructArray.from_arrays([start - base, end - base], ["start", "end"])

    edges = np.concatenate(
        [[0], np.column_stack([start, end]).ravel(), [len(texts.data)]]
    )
    is_kept = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    is_kept[texts.offsets[1:] - 1] = False
    kept_offsets = (
        lengths_to_offsets(texts.lengths - 1) - lengths_to_offsets(end - start)[bounds]
    )
    columns = [
        documents["doc_id"],
        texts.lengths - 1,
        pa.ListArray.from_arrays(bounds, spans),
        Strings(texts.data[is_kept], kept_offsets).to_arrow(),
        documents["copies"],
    ]
    return pa.table(columns, schema=_CLEANED_SCHEMA)


def _sort_bundle(documents: pa.Table) -> tuple[pa.Table, Strings]:
    """Sort a bundle deterministically so byte offsets are stable across passes and retries."""
    documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return documents, encode_with_newlines(documents["text"])


def _min_per_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    min_values = np.full(group_ids.max() + 1, _MAX_DOC_ID)
    np.minimum.at(min_values, group_ids, values)
    return min_values


def _merge_intervals(
    start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals."""
    start = np.sort(start, kind="stable")
    end = np.sort(end, kind="stable")
    after_gap = np.ones(len(start), bool)
    after_gap[1:] = start[1:] > end[:-1]
    return start[after_gap], end[np.roll(after_gap, -1)]


def _pack_arrays(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split values at ``starts`` into byte strings, far cheaper to shuffle than a row per value."""
    offsets = np.append(starts, len(values)) * values.itemsize
    return Strings(values.view(np.uint8), offsets).to_arrow()


def _unpack_arrays(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    strings = Strings.from_arrow(column)
    return strings.data.view(dtype), strings.offsets // np.dtype(dtype).itemsize
