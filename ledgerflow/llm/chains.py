"""Forward-backward sums over many label chains at once.

Long sequences are cut into chunks.  A chunk's product of transition matrices
carries the sums across it, so the cut changes no result and all chunks
advance side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CHUNK = 512


@dataclass
class Chains:
    """Which positions of a flat array of steps form sequences, cut into chunks of up to CHUNK steps."""

    lengths: np.ndarray

    def __post_init__(self):
        parts = -(-self.lengths // CHUNK)
        self.sequence = np.repeat(np.arange(len(parts)), parts)
        self.number = np.arange(len(self.sequence)) - np.repeat(np.cumsum(parts) - parts, parts)
        self.size = np.minimum(self.lengths[self.sequence] - self.number * CHUNK, CHUNK)
        self.start = np.cumsum(self.size) - self.size
        self.order = np.argsort(-self.size, kind="stable")
        steps = np.arange(int(self.size.max()) if len(self.size) else 0)
        self.active = np.searchsorted(-self.size[self.order], -steps, side="left")  # chunks longer than each step


def forward_backward(weights: np.ndarray, lengths: np.ndarray, moves: np.ndarray, begin: np.ndarray,
                     backward: bool = True) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
    """Sums over all label paths of products of positive weights.

    ``weights`` has a row per step of all sequences, one after the other, and a
    column per label; ``moves[i, j]`` weighs a step from i to j; ``begin`` the
    first label.  Returns the log sum of each sequence, each step's label
    probabilities, and the expected number of moves for each pair of labels
    (both None without ``backward``).  An empty sequence has log sum 0.
    """
    chains, labels = Chains(lengths), weights.shape[1]
    order, start, size = chains.order, chains.start, chains.size
    count = len(order)
    first = chains.number == 0
    entry = np.tile(begin, (count, 1)).astype(weights.dtype)
    long = lengths[chains.sequence] > CHUNK
    if long.any():
        across = _products(weights, chains, moves, long)
        for number in range(1, int(chains.number.max()) + 1):
            here = np.flatnonzero(chains.number == number)
            total = np.einsum("ci,cij->cj", entry[here - 1], across[here - 1])
            entry[here] = total / total.sum(axis=1, keepdims=True)
    alpha = np.empty_like(weights)
    scale = np.ones(len(weights), weights.dtype)
    state = np.where(first[:, None], entry, entry @ moves)[order]
    for t, n in enumerate(chains.active.tolist()):
        at = start[order[:n]] + t
        state = (state[:n] if t == 0 else state[:n] @ moves) * weights[at]
        total = state.sum(axis=1)
        state /= total[:, None]
        alpha[at], scale[at] = state, total
    sums = np.concatenate([[0.0], np.cumsum(np.log(scale.astype(np.float64)))])
    ends = np.cumsum(lengths)
    logs = sums[ends] - sums[ends - lengths]
    if not backward:
        return logs, None, None
    exit_ = np.ones((count, labels), weights.dtype)
    if long.any():
        for number in range(int(chains.number.max()), 0, -1):
            here = np.flatnonzero(chains.number == number)
            total = np.einsum("cij,cj->ci", across[here], exit_[here])
            exit_[here - 1] = total / total.sum(axis=1, keepdims=True)
    beta = np.empty_like(weights)
    state = exit_[order]
    for t in range(len(chains.active) - 1, -1, -1):
        n = int(chains.active[t])
        at = start[order[:n]] + t
        beta[at] = state[:n]
        back = (state[:n] * weights[at]) @ moves.T
        state[:n] = back / back.sum(axis=1, keepdims=True)
    shares = alpha * beta
    shares /= shares.sum(axis=1, keepdims=True)
    later = np.ones(len(weights), dtype=bool)
    later[(ends - lengths)[lengths > 0]] = False
    after = np.flatnonzero(later)
    coming = weights[after] * beta[after]
    norm = ((alpha[after - 1] @ moves) * coming).sum(axis=1, keepdims=True)
    return logs, shares, moves * ((alpha[after - 1] / norm).T @ coming)


def _products(weights: np.ndarray, chains: Chains, moves: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Product of all steps of each chunk of a long sequence, scaled to sum 1; other chunks are left empty."""
    labels = weights.shape[1]
    across = np.zeros((len(chains.size), labels, labels), weights.dtype)
    own = chains.order[long[chains.order]]
    sizes = chains.size[own]
    state = np.tile(np.eye(labels, dtype=weights.dtype), (len(own), 1, 1))
    first = chains.number[own] == 0
    for t in range(int(sizes[0])):
        n = int(np.searchsorted(-sizes, -t, side="left"))
        moved = state[:n] @ moves
        if t == 0:
            moved[first[:n]] = state[:n][first[:n]]
        state[:n] = moved * weights[chains.start[own[:n]] + t][:, None, :]
        state[:n] /= state[:n].sum(axis=(1, 2), keepdims=True)
    across[own] = state
    return across
