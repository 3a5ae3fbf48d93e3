"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from itertools import pairwise

import numpy as np

from loadbay.llm.batches import expand_ranges, sizes_to_offsets


def compute_marginals(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the total expected transition counts.

    ``scores`` has one row of label scores per position, for concatenated sequences of the given
    ``lengths``. ``transitions[a, b]`` is the score of label b following label a.

    Rows are packed by time step, longest sequence first, so that one matrix product advances all
    active sequences. Both passes normalize at every step to prevent underflow.
    """
    if not len(scores):
        return scores, np.zeros_like(transitions)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
    step_offsets = sizes_to_offsets(batch_sizes).tolist()
    seq_idx = expand_ranges(np.zeros(len(batch_sizes), np.int64), batch_sizes)
    rows = sizes_to_offsets(lengths)[longest_first][seq_idx] + np.repeat(
        np.arange(len(batch_sizes)), batch_sizes
    )

    exp_transitions = np.exp(transitions - transitions.max()).astype(scores.dtype)
    emissions = scores.take(rows, axis=0)
    emissions = np.exp(
        emissions - np.ascontiguousarray(emissions.T).max(axis=0)[:, None]
    )
    # Multiplying by this matrix broadcasts each row's sum to all of its columns.
    ones = np.ones_like(exp_transitions)

    forward = emissions.copy()
    previous = None
    for start, end in pairwise(step_offsets):
        current = forward[start:end]
        if previous is not None:
            current *= previous[: end - start].dot(exp_transitions)
        current /= current.dot(ones)
        previous = current

    # Update ``emissions`` in place so that each row weights its labels given the current and all later positions.
    backward = np.ones_like(emissions)
    for step in range(len(batch_sizes) - 1, 0, -1):
        prev_start, start, end = step_offsets[step - 1 : step + 2]
        current = emissions[start:end]
        current *= backward[start:end]
        current /= current.dot(ones)
        current.dot(
            exp_transitions.T, out=backward[prev_start : prev_start + end - start]
        )

    joint = forward * backward
    totals = joint.dot(ones)
    prev_rows = np.arange(step_offsets[1], step_offsets[-1]) - np.repeat(
        batch_sizes[:-1], batch_sizes[1:]
    )
    expected_counts = exp_transitions * (
        (forward / totals).take(prev_rows, axis=0).T @ emissions[step_offsets[1] :]
    )
    marginals = np.empty_like(joint)
    marginals[rows] = joint / totals
    return marginals, expected_counts
