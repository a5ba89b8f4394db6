"""A small neural network that predicts a masked token from its left and right context.

Input is a batch of token sequences, in which the outer ``reach`` tokens on each side are context only.
Adjacent windows overlap, so each token's embedding is looked up and updated only once. A token is one
input id or, along a third axis, several ids whose embeddings are summed.

The output is a hierarchical softmax: a softmax predicts the class, and a binary tree path the token within it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import prod
from typing import NamedTuple

import numpy as np

from chatlake.llm.arrays import batch_slices

NO_TARGET = -1
# Block sizes chosen to fit in the CPU cache. They do not affect results.
_SLAB_WINDOWS = 256
_STRIPS_CLASSIFIED = 32
_WEIGHTS_MOVED = 1 << 15
_CACHE_LINE, _ROOM_PER_WINDOW = 64, 320


class _Layers(NamedTuple):
    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    query: np.ndarray
    forks: np.ndarray


class TreePaths(NamedTuple):
    """Flattened tree paths, in order: each branch's target index, node index, side (1 or -1) and prior log-odds."""

    owners: np.ndarray
    forks: np.ndarray
    sides: np.ndarray
    odds: np.ndarray


# Token sequences, their target classes, and the tree paths within those classes.
Batch = tuple[np.ndarray, np.ndarray, TreePaths | None]
# Targets of equal depth, each with a row of branch ids (2 * node, plus 1 if right) and a row of prior log-odds.
PathArrays = tuple[np.ndarray, np.ndarray, np.ndarray]


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed array aligned to a cache line, so that no SIMD access spans two lines."""
    buffer = np.zeros(prod(shape) * dtype.itemsize + _CACHE_LINE, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE)


def _as_column_blocks(matrix: np.ndarray) -> np.ndarray:
    """View a matrix as stacked column blocks if its width divides evenly. BLAS multiplies these without copying."""
    if matrix.shape[1] % _SLAB_WINDOWS:
        return matrix
    return matrix.reshape(len(matrix), -1, _SLAB_WINDOWS).swapaxes(0, 1)


def _as_complex_view(matrix: np.ndarray) -> np.ndarray:
    """View a matrix as complex numbers if its width is even, so that one addition covers two columns."""
    return (
        matrix
        if matrix.shape[1] % 2
        else matrix.view(np.complex64 if matrix.itemsize == 4 else np.complex128)
    )


def _scatter_sum_rows(
    out: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Overwrite each row of ``out`` with the sum of the values that ``row_indices`` maps to it."""
    out.view(np.uint8).fill(0)
    out = _as_complex_view(out)
    values = _as_complex_view(values)
    for column in range(out.shape[1]):
        np.add.at(out[:, column], row_indices, values[:, column])


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Weights are held in one flat array, so they are easy to send and average."""

    inputs: int
    classes: int
    reach: int = 2
    embedding_size: int = 16
    hidden_size: int = 32
    forks: int = 0
    query_size: int = 8

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.inputs, self.embedding_size),
            (self.hidden_size, 2 * self.reach * self.embedding_size),
            (self.hidden_size, 1),
            (self.classes, self.hidden_size),
            (self.classes, 1),
            (self.query_size, self.hidden_size),
            (self.forks, self.query_size),
        ]

    @cached_property
    def _places(self) -> list[tuple[slice, tuple[int, int]]]:
        ends = accumulate(map(prod, self._shapes()))
        return [
            (slice(end - prod(shape), end), shape)
            for end, shape in zip(ends, self._shapes())
        ]

    def _layers(self, weights: np.ndarray) -> _Layers:
        return _Layers(
            *[
                weights[layer_slice].reshape(shape)
                for layer_slice, shape in self._places
            ]
        )

    def initial_weights(
        self, class_log_probabilities: np.ndarray, seed: int, zero_init_inputs: int = 0
    ) -> np.ndarray:
        """Return weights that predict each class at its base rate and each tree branch at its prior odds.

        The last ``zero_init_inputs`` embeddings start at zero, so that they add no noise before they are trained.
        """
        weights = np.zeros(sum(map(prod, self._shapes())), np.float32)
        layers = self._layers(weights)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.3, layers.embeddings.shape)
        layers.embeddings[self.inputs - zero_init_inputs :] = 0
        layers.hidden[:] = rng.normal(
            0, layers.hidden.shape[1] ** -0.5, layers.hidden.shape
        )
        layers.query[:] = rng.normal(0, self.hidden_size**-0.5, layers.query.shape)
        layers.output_bias[:, 0] = class_log_probabilities
        return weights

    def classify(
        self, weights: np.ndarray, sequences: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the target class log-probability and query vector of each inner token, computed in batches."""
        probs = np.empty(targets.size, weights.dtype)
        queries = np.empty((targets.size, self.query_size), weights.dtype)
        executor, width = None, targets.shape[1]
        for batch in batch_slices(len(sequences), _STRIPS_CLASSIFIED):
            if executor is None or executor.shape != targets[batch].shape:
                executor = _BatchExecutor(
                    self._layers(weights), self.reach, targets[batch].shape
                )
            out_slice = slice(batch.start * width, batch.stop * width)
            probs[out_slice], queries[out_slice] = executor.classify(
                sequences[batch], targets[batch].ravel()
            )
        return np.log(np.maximum(probs, 1e-30)), queries

    def follow(
        self,
        weights: np.ndarray,
        queries: np.ndarray,
        path_groups: Iterable[PathArrays],
    ) -> np.ndarray:
        """Return the log-probability of each query's tree path, or 0 if it has none."""
        node_vectors = self._layers(weights).forks
        path_losses = np.zeros(len(queries))
        branch_vectors = np.stack([-node_vectors, node_vectors], axis=1).reshape(
            -1, self.query_size
        )
        for query_indices, branches, prior_log_odds in path_groups:
            products = branch_vectors.take(branches.ravel(), axis=0)
            products *= queries.take(query_indices, axis=0).repeat(
                branches.shape[1], axis=0
            )
            losses = np.log(
                1 + _odds_against(_row_sums(products), prior_log_odds.reshape(-1))
            )
            path_losses[query_indices] = _row_sums(
                losses.astype(np.float64).reshape(branches.shape)
            )
        return -path_losses

    def log_probabilities(
        self,
        weights: np.ndarray,
        sequences: np.ndarray,
        targets: np.ndarray,
        paths: TreePaths | None = None,
    ) -> np.ndarray:
        """Return the joint log-probability of the target class and tree path for each inner token of a batch."""
        class_log_probs, queries = self.classify(weights, sequences, targets)
        if paths is None:
            return class_log_probs
        edges = (
            np.arange(len(paths.owners)),
            (2 * paths.forks + (paths.sides > 0))[:, None],
            paths.odds[:, None],
        )
        return class_log_probs + np.bincount(
            paths.owners,
            self.follow(weights, queries[paths.owners], [edges]),
            targets.size,
        )

    def gradients(
        self, weights: np.ndarray, batches: Iterable[Batch]
    ) -> Iterator[np.ndarray]:
        """Yield the :meth:`gradient` of each batch at the current weights. Each result overwrites the previous one."""
        gradient = _aligned_zeros(weights.shape, weights.dtype)
        executor = None
        grads = self._layers(gradient)
        for sequences, targets, paths in batches:
            if executor is None or executor.shape != targets.shape:
                executor = _BatchExecutor(
                    self._layers(weights), self.reach, targets.shape
                )
            executor.differentiate(sequences, targets.ravel(), paths, grads)
            if executor.share == 1:
                gradient /= targets.size
            yield gradient

    def gradient(
        self,
        weights: np.ndarray,
        sequences: np.ndarray,
        targets: np.ndarray,
        paths: TreePaths | None = None,
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood. ``NO_TARGET`` positions contribute nothing."""
        return next(self.gradients(weights, [(sequences, targets, paths)]))


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _odds_against(logits: np.ndarray, prior_log_odds: np.ndarray) -> np.ndarray:
    """Return the odds against each branch, ``exp(-(logits + prior_log_odds))``, overwriting ``logits``."""
    logits += prior_log_odds
    logits[logits < -80] = -80
    return np.exp(np.negative(logits, out=logits), out=logits)


class _BatchExecutor:
    """Runs forward and backward passes, reusing its buffers across batches whose targets have the same ``shape``.

    Contexts have one row per window; hidden activations and class scores have one column per window.
    """

    def __init__(self, layers: _Layers, reach: int, shape: tuple[int, int]):
        self.shape, self._layers = shape, layers
        num_windows, (hidden_size, context_size), dtype = (
            prod(shape),
            layers.hidden.shape,
            layers.hidden.dtype,
        )
        self._each = np.arange(num_windows)
        self._ones = np.ones((num_windows, 1), dtype)
        # Division by a power of two is exact, so in that case apply the averaging factor up front at no cost.
        self.share = dtype.type(1 / num_windows if num_windows.bit_count() == 1 else 1)
        # The context is every position in the window except the centre.
        offsets = np.delete(np.arange(2 * reach + 1), reach)
        seq_len = shape[1] + 2 * reach
        positions = (
            np.arange(shape[0] * seq_len).reshape(-1, seq_len, 1)[:, : shape[1]]
            + offsets
        )
        self._tokens = positions.ravel()
        # Map (context slot, token) to a buffer row. Unused pairs at sequence ends map to a final row of zero padding.
        self._uses = np.full((len(offsets), shape[0] * seq_len), positions.size)
        self._uses[np.arange(len(offsets)), positions] = np.arange(
            positions.size
        ).reshape(positions.shape)
        self._by_slot = _aligned_zeros(
            (positions.size + 1, layers.embeddings.shape[1]), dtype
        )
        self._contexts = self._by_slot[:-1].reshape(num_windows, context_size)
        # A final row of ones folds the output bias into the matrix multiplication.
        augmented = _aligned_zeros((hidden_size + 1, num_windows), dtype)
        self._hidden, augmented[-1] = augmented[:-1], 1
        self._error = _aligned_zeros((hidden_size, num_windows), dtype)
        self._room = _aligned_zeros(
            (num_windows * max(len(layers.output), _ROOM_PER_WINDOW),), dtype
        )
        self._chances = self._spare(0, (len(layers.output), num_windows))
        self._context_slabs, self._hidden_slabs = _as_column_blocks(
            self._contexts.T
        ), _as_column_blocks(self._hidden)
        self._extended_slabs, self._chance_slabs = _as_column_blocks(
            augmented
        ), _as_column_blocks(self._chances)
        self._error_slabs = _as_column_blocks(self._error)

    def _spare(self, index: int, shape: tuple[int, int]) -> np.ndarray:
        """Return the scratch array at ``index``. Successive steps share one buffer to keep it in the CPU cache."""
        size = shape[0] * shape[1]
        buffer = self._room[index * size : (index + 1) * size]
        return (
            buffer.reshape(shape)
            if len(buffer) == size
            else np.empty(shape, buffer.dtype)
        )

    def _forward(self, input_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return the unnormalized class probabilities and the query vectors."""
        layers = self._layers
        hidden = self._hidden
        logits = self._chances
        embedded = layers.embeddings.take(input_ids[0], axis=0)
        for feature in range(1, len(input_ids)):
            embedded += layers.embeddings.take(input_ids[feature], axis=0)
        embedded.take(self._tokens, axis=0, out=self._by_slot[:-1], mode="clip")
        hidden_weights = (
            layers.hidden
            if self._hidden_slabs is hidden
            else np.asfortranarray(layers.hidden)
        )
        np.matmul(hidden_weights, self._context_slabs, out=self._hidden_slabs)
        hidden += layers.hidden_bias
        np.tanh(hidden, out=hidden)
        queries = hidden.T @ layers.query.T
        output_weights = np.concatenate([layers.output, layers.output_bias], axis=1)
        np.matmul(output_weights, self._extended_slabs, out=self._chance_slabs)
        logits -= logits.max(axis=0)
        return np.exp(logits, out=logits), queries

    def _rows(self, sequences: np.ndarray) -> np.ndarray:
        return sequences.reshape(self._uses.shape[1], -1).T.copy()

    def classify(
        self, sequences: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the label probability and query vector of each window."""
        scores, queries = self._forward(self._rows(sequences))
        return (
            scores.take(labels * len(labels) + self._each) * (1 / scores.sum(axis=0)),
            queries,
        )

    def _turn(
        self, queries: np.ndarray, paths: TreePaths, grads: _Layers
    ) -> np.ndarray:
        """Write the tree node gradients to ``grads`` and return the query gradients."""
        query_grads = np.empty(queries.shape, queries.dtype)
        shape = len(paths.owners), queries.shape[1]
        queries = queries.take(
            paths.owners, axis=0, out=self._spare(0, shape), mode="clip"
        )
        node_vectors = self._layers.forks.take(
            paths.forks, axis=0, out=self._spare(1, shape), mode="clip"
        )
        products = np.multiply(queries, node_vectors, out=self._spare(2, shape))
        odds_against = _odds_against(paths.sides * _row_sums(products), paths.odds)
        # BLAS broadcasts a value along a row faster than NumPy, but needs an inner dimension of at least two.
        padded_grads = np.zeros((2, len(odds_against)), queries.dtype)
        np.divide(paths.sides * odds_against, -1 - odds_against, out=padded_grads[0])
        logit_grads = np.matmul(
            padded_grads.T, np.full((2, queries.shape[1]), self.share), out=products
        )
        queries *= logit_grads
        node_vectors *= logit_grads
        _scatter_sum_rows(query_grads, paths.owners, node_vectors)
        _scatter_sum_rows(grads.forks, paths.forks, queries)
        return query_grads

    def differentiate(
        self,
        sequences: np.ndarray,
        labels: np.ndarray,
        paths: TreePaths | None,
        grads: _Layers,
    ) -> None:
        """Backpropagate the negative log-likelihood into ``grads``, weighting each window by ``share``."""
        layers = self._layers
        hidden = self._hidden
        error = self._error
        input_ids = self._rows(sequences)
        (scores, queries), loss_weights = (
            self._forward(input_ids),
            (labels != NO_TARGET) * self.share,
        )
        scores *= loss_weights / scores.sum(axis=0)
        scores.ravel()[labels * len(labels) + self._each] -= loss_weights
        grads.output_bias[:] = scores @ self._ones
        np.matmul(layers.output.T, self._chance_slabs, out=self._error_slabs)
        grads.output[:] = scores @ hidden.T
        if paths is None:
            grads.query[:], grads.forks[:] = 0, 0
        else:
            query_grads = self._turn(queries, paths, grads)
            grads.query[:] = query_grads.T @ hidden.T
            error += np.matmul(
                layers.query.T, query_grads.T, out=self._spare(0, error.shape)
            )
        error *= np.subtract(1, np.multiply(hidden, hidden, out=hidden), out=hidden)
        grads.hidden_bias[:], grads.hidden[:] = (
            error @ self._ones,
            error @ self._contexts,
        )

        np.matmul(self._error_slabs.mT, layers.hidden, out=self._context_slabs.mT)
        token_grads = self._by_slot.take(self._uses[0], axis=0)
        for slot in range(1, len(self._uses)):
            token_grads += self._by_slot.take(self._uses[slot], axis=0)
        _scatter_sum_rows(
            grads.embeddings,
            input_ids.ravel(),
            np.concatenate([token_grads] * len(input_ids)),
        )


class RmsProp:
    """RMSProp optimizer. Updates a copy of ``weights``, scaling each weight's step by its recent gradients."""

    def __init__(self, weights: np.ndarray, learning_rate: float, decay: float = 0.99):
        self.weights, mean_squares, scratch = (
            _aligned_zeros(weights.shape, weights.dtype) for _ in range(3)
        )
        self.weights[:], self._rate, self._memory, self._steps = (
            weights,
            learning_rate,
            decay,
            0,
        )
        self._portions = [
            (
                block,
                self.weights[block],
                mean_squares[block],
                scratch[: block.stop - block.start],
            )
            for block in batch_slices(len(weights), _WEIGHTS_MOVED)
        ]

    def step(self, gradient: np.ndarray) -> None:
        """Apply one gradient descent update to the weights."""
        self._steps += 1
        ema_weight = max(1 - self._memory, 1 / self._steps)
        for block, weights, mean_squares, scratch in self._portions:
            grads = gradient[block]
            np.square(grads, out=scratch)
            scratch += 1e-10
            scratch -= mean_squares
            scratch *= ema_weight
            mean_squares += scratch
            np.divide(grads, np.sqrt(mean_squares, out=scratch), out=scratch)
            scratch *= self._rate
            weights -= scratch
