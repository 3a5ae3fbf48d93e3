"""Deterministic data-parallel training of a window network on a full corpus.

Each epoch is split into phases, and each phase ends four times as far into the corpus as the previous one.
Within a phase, several replicas train from the same parameters and are then averaged. A document's hash
determines its phase, its replica and its order within that replica, and the token count determines the number
of phases and replicas. The result is therefore independent of partitioning, file layout and core count. The first
phases are short at any corpus size, because averaging only works well when replicas start from a trained model.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, size

from loadbay.llm.scratch import store
from loadbay.llm.window_network import BATCH_TOKENS, Adam, WindowNetwork, rough_exp

# Storage layout of a token: its input symbol and its prediction target.
TOKEN_DTYPE = np.dtype([("symbol", "<i2"), ("target", "<i2")])

# Learning rates for the final phases. A large corpus has additional earlier phases, which use the first rate.
_LEARNING_RATES = (0.02, 0.01, 0.005, 0.002)

_FIRST_PHASE_TOKENS = 1 << 17
_TOKENS_PER_REPLICA = 1 << 21
_MIN_REPLICAS = 4
_SHUFFLE_BUFFER_TOKENS = 1 << 20

# Replica parameters are summed as fixed-point integers with this resolution, so the sum is order-independent.
_FIXED_POINT_STEP = 2.0**-40


def store_by_phase(encoded_df: DataFrame, num_tokens: int) -> DataFrame:
    """Store documents partitioned by phase, so that each phase reads only its own partition.

    ``encoded_df`` must have the hash column ``lot``, and ``num_tokens`` is its total token count.
    """
    phase_ends = _compute_phase_boundaries(num_tokens)
    slot = pmod("lot", lit(phase_ends[-1]))
    return store(
        encoded_df.withColumn(
            "phase", size(F.filter(lit(phase_ends), lambda end: end <= slot))
        ),
        "phase",
    )


def train_network(
    docs: DataFrame,
    num_tokens: int,
    network: WindowNetwork,
    parameters: np.ndarray,
    priors: np.ndarray,
    epochs: int,
) -> np.ndarray:
    """Train for ``epochs`` on the output of :func:`store_by_phase` and return the final parameters.

    The ``data`` column holds each document's tokens as ``TOKEN_DTYPE`` records. Only the aggregated
    parameters of each phase are collected to the driver.
    """
    phase_ends = _compute_phase_boundaries(num_tokens)
    rates = (
        _LEARNING_RATES[:1] * (len(phase_ends) - len(_LEARNING_RATES)) + _LEARNING_RATES
    )
    for epoch in range(epochs if num_tokens else 0):
        for phase, (start, end) in enumerate(pairwise([0, *phase_ends])):
            expected_tokens = num_tokens * (end - start) / phase_ends[-1]
            replicas = max(
                _MIN_REPLICAS, math.ceil(expected_tokens / _TOKENS_PER_REPLICA)
            )
            phase_df = docs.where(col("phase") == phase).withColumn(
                "replica", pmod(F.hash("lot"), lit(replicas))
            )
            sorted_df = phase_df.repartitionById(
                replicas, "replica"
            ).sortWithinPartitions("replica", "lot")
            parameters = _train_phase(
                sorted_df,
                expected_tokens,
                network,
                parameters,
                priors,
                rates[phase] / (1 + epoch),
            )
    return parameters


def _compute_phase_boundaries(num_tokens: int) -> list[int]:
    phase_ends = [1]
    while (
        len(phase_ends) < len(_LEARNING_RATES)
        or num_tokens > _FIRST_PHASE_TOKENS * phase_ends[-1]
    ):
        phase_ends.append(4 * phase_ends[-1])
    return phase_ends


def _train_phase(
    df: DataFrame,
    expected_tokens: float,
    network: WindowNetwork,
    init_params: np.ndarray,
    priors: np.ndarray,
    lr: float,
) -> np.ndarray:
    """Train the replicas and average their parameters, weighting each by its share of ``expected_tokens``."""

    def train_replica(documents: Iterable[bytes]) -> np.ndarray:
        parameters, tokens_seen = init_params.copy(), 0
        optimizer = Adam(parameters, lr)
        rng = np.random.default_rng(0)
        for tokens, doc_lengths in _iter_token_chunks(documents):
            padded, positions = network.laid_out(tokens["symbol"], doc_lengths)
            order = rng.permutation(len(positions))
            for batch in np.split(order, range(BATCH_TOKENS, len(order), BATCH_TOKENS)):
                contexts = network.contexts(padded, positions[batch])
                optimizer.step(
                    network.gradient(
                        parameters, contexts, tokens["target"][batch], priors, rough_exp
                    )
                )
            tokens_seen += len(positions)
        return np.rint(
            np.append(parameters, 1.0)
            * (tokens_seen / expected_tokens / _FIXED_POINT_STEP)
        ).astype(np.int64)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, replica_rows in groupby(rows, itemgetter(0)):
            weighted_params = train_replica(map(itemgetter(1), replica_rows))
            yield pa.record_batch(
                {"place": np.arange(len(weighted_params)), "steps": weighted_params}
            )

    params_df = df.select("replica", "data").mapInArrow(
        train_partition, "place long, steps long"
    )
    sums_table = (
        store(params_df.groupBy("place").agg(F.sum("steps").alias("steps")))
        .toArrow()
        .sort_by("place")
    )
    weighted_sums = sums_table["steps"].to_numpy()
    return (
        (weighted_sums[:-1] / weighted_sums[-1]).astype(np.float32)
        if weighted_sums.any()
        else init_params
    )


def _iter_token_chunks(
    documents: Iterable[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield tokens and document lengths in chunks of whole documents, independent of how the input is batched."""

    def build_chunk(buffer: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.frombuffer(b"".join(buffer), TOKEN_DTYPE),
            np.array(list(map(len, buffer))) // TOKEN_DTYPE.itemsize,
        )

    buffer, buffered_tokens = [], 0
    for document in filter(None, documents):
        buffer.append(document)
        buffered_tokens += len(document) // TOKEN_DTYPE.itemsize
        if buffered_tokens >= _SHUFFLE_BUFFER_TOKENS:
            yield build_chunk(buffer)
            buffer, buffered_tokens = [], 0
    if buffer:
        yield build_chunk(buffer)
