"""Distributed training and document scoring for a gated recurrent language model.

Training makes one pass over the corpus, in stages, using federated averaging (McMahan et al.,
2017). In each stage, tasks start from the same weights and train on their own partitions, and their
updates are averaged, weighted by token count. Early stages are short so that tasks converge on a
shared hidden representation before training independently for longer.

A token's probability is the network's probability for its symbol, multiplied by the token's
smoothed share of that symbol's count. The model therefore supports any vocabulary size as well as
out-of-vocabulary words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.arrays import lengths_to_offsets, slice_batches
from wattline.llm.columns import document_id, document_key, document_text
from wattline.llm.recurrent import END, Adam, Network
from wattline.llm.vocabulary import (
    SLICE_BYTES,
    SMOOTHING,
    SymbolTable,
    Vocabulary,
    build_vocabulary,
    rank_in,
    tokenize,
)
from wattline.plans.lookups import salt
from wattline.session import checkpoint, register_module_by_value

register_module_by_value(__name__)

# Weight deltas are quantized to multiples of this step so their sum is independent of task order.
_WEIGHT_STEP = 2.0**-12
_SUM_SCHEMA = "tokens bigint, change array<bigint>"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_symbols double, "
    "rare array<binary>"
)
_MIN_UPDATES_PER_SLICE = 48


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters."""

    units: int = 16
    own_symbols: int = 768
    spelling_groups: int = 256
    classes: int = 24
    # Number of frequent tokens whose counts are shipped to each task. The rest require a join.
    common_tokens: int = 250_000
    window: int = 24
    max_lanes: int = 384
    learning_rate: float = 0.02
    # Cumulative percentage of documents processed by the end of each stage.
    stage_percents: tuple[int, ...] = (4, 20, 100)
    seed: int = 0


class LanguageModel(NamedTuple):
    vocabulary: Vocabulary
    network: Network


def train_language_model(
    documents: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Build a vocabulary and train the network on all of ``documents``.

    Empty input yields a uniform distribution over symbols. Token counts are independent of
    partitioning. The weights vary slightly with it, since it determines each task's documents.
    """
    percent = salt(document_key(), buckets=100)
    texts = documents.select(document_text().alias("text"), percent.alias("percent"))
    vocabulary = build_vocabulary(
        texts.select("text"),
        training.own_symbols,
        training.spelling_groups,
        training.common_tokens,
    )
    symbols = vocabulary.symbols
    network = Network.from_frequencies(
        symbols.mass, training.classes, training.units, training.seed
    )
    num_reducers = math.isqrt(documents.sparkSession.sparkContext.defaultParallelism)
    for start, end in pairwise((0, *training.stage_percents)):
        partial_sums = (
            texts.filter(F.col("percent").between(start, end - 1))
            .select("text")
            .mapInArrow(
                partial(_train_partition, network, symbols, training), _SUM_SCHEMA
            )
            .repartition(num_reducers)
            .mapInArrow(_sum_weight_deltas, _SUM_SCHEMA)
        )
        for total in _sum_weight_deltas(partial_sums.toArrow().to_batches()):
            mean_delta = (
                total["change"].flatten().to_numpy() / total["tokens"][0].as_py()
            )
            network = network.with_vector(
                network.vector + np.float32(mean_delta * _WEIGHT_STEP)
            )
    return LanguageModel(vocabulary, network)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each document, including its end token.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``unigram_score`` (a
    smoothed unigram baseline) and the model's ``score``. A null or empty text contains only the end
    token. IDs do not affect scoring and may be null or duplicated.
    """
    vocabulary = model.vocabulary
    texts = documents.select(document_id(), document_text().alias("text"))
    common_vocab = vocabulary.common, vocabulary.common_counts
    scorer = partial(_score_batches, model.network, vocabulary.symbols, *common_vocab)
    # Checkpoint to keep the generated row IDs stable across task retries.
    scored = checkpoint(
        texts.mapInArrow(scorer, _SCORE_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    # Frequent tokens skip this join. If an unseen token is a hot key, Spark handles the skew.
    rare_sums = (
        scored.select("row", F.explode("rare").alias("token"))
        .join(vocabulary.counts, "token", "left")
        .groupBy("row")
        .agg(
            F.count("count").alias("rare_known"),
            F.sum(F.log10(F.zeroifnull("count") + SMOOTHING)).alias("rare_log_counts"),
        )
    )
    log_counts = F.col("log_counts") + F.zeroifnull("rare_log_counts")
    log_total = math.log10(vocabulary.total + SMOOTHING * (vocabulary.distinct + 1))
    return scored.join(rare_sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("unigram_score"),
        (log_counts + F.col("log_symbols")).alias("score"),
    )


def _train_partition(
    start: Network,
    symbols: SymbolTable,
    training: TrainingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition, yielding its token count and the weight delta scaled by that count."""
    network = start.with_vector(start.vector.copy())
    optimizer = Adam(network.vector, training.learning_rate)
    num_tokens = 0
    for batch in slice_batches(batches, SLICE_BYTES):
        stream = symbols.of(tokenize(batch["text"])[0])
        num_tokens += len(stream)
        for gradient in network.gradients(
            _split_into_lanes(stream, training), training.window
        ):
            optimizer.step(gradient)
    if num_tokens:
        quantized_delta = np.rint(
            (network.vector - start.vector) / _WEIGHT_STEP
        ).astype(np.int64)
        yield pa.record_batch(
            {"tokens": [num_tokens], "change": [quantized_delta * num_tokens]}
        )


def _split_into_lanes(stream: np.ndarray, training: TrainingConfig) -> np.ndarray:
    """Split a symbol stream into parallel sequences (lanes) that overlap by one time step.

    The last lane is padded to the same length by wrapping around to the start of the stream.
    """
    target_lanes = len(stream) // (training.window * _MIN_UPDATES_PER_SLICE)
    num_lanes = int(np.clip(target_lanes, 1, training.max_lanes))
    num_steps = -(-len(stream) // num_lanes)
    padded = np.insert(np.resize(stream, num_lanes * num_steps), 0, END)
    return np.lib.stride_tricks.sliding_window_view(padded, num_steps + 1)[
        ::num_steps
    ].T


def _sum_weight_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    num_tokens, delta_sum = 0, 0
    for batch in batches:
        for count, delta in zip(batch["tokens"], batch["change"]):
            num_tokens = num_tokens + count.as_py()
            delta_sum = delta_sum + delta.values.to_numpy()
    if num_tokens:
        yield pa.record_batch({"tokens": [num_tokens], "change": [delta_sum]})


def _score_batches(
    network: Network,
    symbols: SymbolTable,
    common: pa.Array,
    common_counts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's common-token sums, ``rare`` tokens and log10 symbol score."""
    is_known = np.append(common_counts > 0, False).astype(np.int64)
    log_counts = np.append(np.log10(common_counts + SMOOTHING), 0)
    log_mass = np.log10(symbols.mass)

    def encode_slice(batch_slice: pa.RecordBatch) -> tuple[np.ndarray, pa.RecordBatch]:
        tokens, bounds = tokenize(batch_slice["text"])
        ranks = rank_in(common, tokens)
        stream = symbols.of_ranked(tokens, ranks)
        rare_idx = np.flatnonzero(ranks == len(common))
        rare_tokens = tokens.to_arrow().take(rare_idx).cast(pa.binary())
        stats = {
            "doc_id": batch_slice["doc_id"],
            "n_tokens": np.diff(bounds),
            "n_known": np.add.reduceat(is_known[ranks], bounds[:-1]),
            "log_counts": np.add.reduceat(log_counts[ranks], bounds[:-1]),
            "log_symbols": -np.add.reduceat(log_mass[stream], bounds[:-1]),
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(rare_idx, bounds), rare_tokens
            ),
        }
        return stream, pa.record_batch(stats)

    # Score the whole batch at once so that more lanes run in parallel with the longest text.
    for batch in filter(len, batches):
        streams, slice_stats = zip(
            *map(encode_slice, slice_batches([batch], SLICE_BYTES))
        )
        stats = pa.concat_batches(slice_stats)
        offsets = lengths_to_offsets(stats["n_tokens"].to_numpy())
        log_likelihoods = network.log_likelihoods(
            np.concatenate(streams), offsets
        ) / math.log(10)
        scores = pa.array(log_likelihoods + stats["log_symbols"].to_numpy())
        yield stats.set_column(
            stats.schema.get_field_index("log_symbols"), "log_symbols", scores
        )
