"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context; a document's score is the
sum of these conditional log-probabilities. A window network predicts the word's class, then the word within
that class using a hierarchical softmax (Morin and Bengio, 2005). Every corpus word has its own leaf:
exact counts give the prior odds at each internal node, and the context adjusts them. On the input side,
every word has a unique pair of embedding rows (Li et al., 2016), so the number of weights grows with the
square root of the vocabulary size.

The network is trained on every word using iterative parameter mixing (McDonald et al., 2010): each task
runs gradient descent on its own partition, and Spark averages the weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    run_start_mask,
    lengths_to_offsets,
    batch_slices,
)
from chatlake.llm.vocabulary import NUM_SHAPES, WordFrequencies, Vocabulary
from chatlake.llm.window_network import (
    NO_TARGET,
    Batch,
    RmsProp,
    TreePaths,
    PathArrays,
    WindowNetwork,
)
from chatlake.sources.scratch import materialize
from chatlake.sources.shipping import ship_library

_BOUNDARY_ID = NUM_SHAPES
# Nodes in a tree's top levels each have their own vector. Deeper nodes share vectors.
_TOP_LEVELS = 6
# The buffer of incomplete paths grows by this many levels at a time.
_SPARE_LEVELS = 4
_STRIP_TOKENS, _STRIPS_PER_BATCH = 32, 32
_TURNS_PER_BATCH = 1 << 13
_WEIGHTS_PER_BLOCK = 256
# A path step, packed into eight bytes so one lookup fetches it. branch = 2 * node, plus 1 for the right child.
_TURN_DTYPE = np.dtype([("branch", np.int32), ("odds", np.float32)])


@dataclass(frozen=True)
class _NetworkInputs:
    """Texts packed into fixed-length sequences (strips). Word ``i`` is at flat index ``places[i]`` of ``targets``.

    A target's tree path is the slice of ``ways`` with offset ``starts`` and length ``depths``.
    ``by_word`` holds the positions sorted by word id.
    """

    inputs: np.ndarray
    targets: np.ndarray
    starts: np.ndarray
    depths: np.ndarray
    ways: np.ndarray
    places: np.ndarray
    by_word: np.ndarray

    def batches(self, order: np.ndarray) -> Iterator[Batch]:
        """Yield mini-batches of sequences in the given order, with their targets and tree paths."""
        for batch in batch_slices(len(order), _STRIPS_PER_BATCH):
            indexes = order[batch]
            depths = self.depths.take(indexes, axis=0).ravel().astype(np.intp)
            step_idx = (
                self.starts.take(indexes, axis=0).ravel() + depths - depths.cumsum()
            ).repeat(depths)
            step_idx += np.arange(len(step_idx))
            word_idx = np.arange(len(depths)).repeat(depths)
            steps = self.ways.take(step_idx)
            branches = steps["branch"].copy()
            nodes = (branches >> 1).astype(np.intp)
            signs = (2 * (branches.astype(np.int8) & 1) - 1).astype(np.float32)
            yield self.inputs[indexes], self.targets.take(indexes, axis=0), TreePaths(
                word_idx, nodes, signs, steps["odds"]
            )

    def ways_by_depth(self) -> Iterator[PathArrays]:
        """Yield positions grouped by depth, each with a row of branches and log-odds. Paths are read in order."""
        depths = self.depths.take(self.by_word)
        positions = self.by_word.take(depths.argsort(kind="stable"))
        for depth, group in enumerate(
            np.split(positions, np.bincount(depths).cumsum())[1:-1], 1
        ):
            starts = self.starts.take(group)
            paths = sliding_window_view(self.ways.view(np.int64), depth)
            for batch in batch_slices(len(group), _TURNS_PER_BATCH // depth):
                steps = paths[starts[batch]].view(_TURN_DTYPE)
                yield group[batch], steps["branch"], steps["odds"]


def _child_ranges(
    low: np.ndarray, middle: np.ndarray, high: np.ndarray, indexes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of the selected child ranges. All left children are indexed before all right children."""
    bounds = np.concatenate([low, middle, high])
    return bounds.take(indexes), bounds[len(low) :].take(indexes)


def _factorize_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each id's index among the unique ids, the sorted unique ids, and the argsort of ``ids``."""
    index_bits = len(ids).bit_length()
    keys = np.sort(ids.astype(np.int64) << index_bits | np.arange(len(ids)))
    sorted_ids = keys >> index_bits
    codes = np.empty(len(ids), np.int32)
    is_run_start = run_start_mask(sorted_ids)
    order = keys & ((1 << index_bits) - 1)
    codes[order] = is_run_start.cumsum(dtype=np.int32) - 1
    return codes, sorted_ids.compress(is_run_start), order


class WordCodes:
    """Maps each word id to its embedding rows, its class, and its path through that class's tree.

    The most frequent words get a dedicated first row and class; other words use those of their shape.
    A class is a range of ids, and each node splits its range in half by count until one word remains.
    """

    def __init__(
        self,
        frequencies: WordFrequencies,
        row_words: np.ndarray,
        class_words: np.ndarray,
    ):
        self.frequencies = frequencies
        self._own_rows = pd.Index(row_words)
        self._own_classes = pd.Index(class_words)
        num_dedicated = np.bincount(self._shapes(class_words), minlength=NUM_SHAPES)
        self._lows = np.append(
            frequencies.bounds[:-1] + num_dedicated, class_words
        ).astype(np.float64)
        self._highs = np.append(frequencies.bounds[1:], class_words + 1).astype(
            np.float64
        )
        self._side = isqrt(frequencies.bounds[-1]) + 1

    def _shapes(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.frequencies.bounds, ids, "right") - 1

    def untrained(self, seed: int) -> tuple[WindowNetwork, np.ndarray]:
        """Return a network sized for these codes, and initial weights that predict the unigram distribution."""
        pair_rows = 2 * self._side + 1
        num_nodes = (NUM_SHAPES << _TOP_LEVELS) + self._side
        network = WindowNetwork(
            _BOUNDARY_ID + 1 + len(self._own_rows) + pair_rows,
            len(self._lows),
            forks=num_nodes,
        )
        class_mass = self.frequencies.mass_below(
            self._highs
        ) - self.frequencies.mass_below(self._lows)
        return network, network.initial_weights(
            np.log(class_mass / class_mass.sum()), seed, pair_rows
        )

    def _halved(self, *ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split ranges in half by mass, given their bounds and the cumulative mass at each bound.

        Return the split points, the cumulative mass at each, and the log-odds of the right child.
        """
        low, high, low_mass, high_mass = ranges
        middle = np.clip(
            self.frequencies.id_at((low_mass + high_mass) / 2), low + 1, high - 1
        )
        middle_mass = self.frequencies.mass_below(middle)
        return (
            middle,
            middle_mass,
            np.log(
                (high_mass - middle_mass) / (middle_mass - low_mass), dtype=np.float32
            ),
        )

    def _ways(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened tree paths for sorted, unique word ids, with each path's offset and depth.

        The trees are traversed breadth-first. The words under a node are ``ids[first:last]``, so the cost
        of a step does not depend on how many there are.
        """
        ids = ids.astype(np.float64)
        mass_below = self.frequencies.mass_below
        first, last = np.searchsorted(ids, [self._lows, self._highs])
        trees = np.flatnonzero((last > first) & (self._highs - self._lows > 1))
        low, high, first, last = (
            values[trees] for values in (self._lows, self._highs, first, last)
        )
        low_mass = mass_below(low)
        high_mass = mass_below(high)
        nodes = (trees << _TOP_LEVELS) + 1
        prefixes = np.empty((len(trees), 0), np.int64)
        starts = np.zeros(len(ids), int)
        depths = np.zeros(len(ids), "u1")
        paths = [prefixes]
        while len(prefixes):
            level = len(paths) - 1
            middle, middle_mass, log_odds = self._halved(low, high, low_mass, high_mass)
            if level >= _TOP_LEVELS:
                nodes = middle.astype(np.int64)
                nodes += (NUM_SHAPES << _TOP_LEVELS) - nodes // self._side * self._side
            steps = np.empty((len(prefixes), 2), _TURN_DTYPE)
            steps["branch"][:, 0], steps["branch"][:, 1] = 2 * nodes, 2 * nodes + 1
            steps["odds"][:, 0], steps["odds"][:, 1] = -log_odds, log_odds

            left = ids.take(first) < middle
            right = ids.take(last - 1) >= middle
            split = first + left * (last - first)
            branching = np.flatnonzero(left & right)
            split[branching] = np.searchsorted(ids, middle.take(branching))
            visited = np.column_stack([left, right])
            is_leaf = np.column_stack([middle - low == 1, high - middle == 1])
            internal = np.flatnonzero(visited & ~is_leaf)
            leaves = np.flatnonzero(visited & is_leaf)

            if level == prefixes.shape[1]:
                prefixes = np.concatenate(
                    [prefixes, np.zeros((len(prefixes), _SPARE_LEVELS), np.int64)],
                    axis=1,
                )
            completed = prefixes.take(leaves >> 1, axis=0)
            prefixes = prefixes.take(internal >> 1, axis=0)
            completed[:, level], prefixes[:, level] = map(
                steps.view(np.int64).take, (leaves, internal)
            )
            word_idx = split.take(leaves >> 1) + (leaves & 1) - 1
            starts[word_idx] = sum(block.size for block in paths) + np.arange(
                0, completed.size, completed.shape[1]
            )
            depths[word_idx] = level + 1
            paths.append(completed)

            children = (internal >> 1) + (internal & 1) * len(middle)
            low, high = _child_ranges(low, middle, high, children)
            low_mass, high_mass = _child_ranges(
                low_mass, middle_mass, high_mass, children
            )
            first, last = _child_ranges(first, split, last, children)
            if level + 1 < _TOP_LEVELS:
                nodes = nodes.take(internal >> 1)
                nodes += nodes % (1 << _TOP_LEVELS) + (internal & 1)
        return np.concatenate(paths, axis=None).view(_TURN_DTYPE), starts, depths

    def strips(
        self, ids: np.ndarray, lengths: np.ndarray, reach: int
    ) -> _NetworkInputs:
        """Pack texts of the given lengths into sequences, with boundary tokens so no window spans two texts."""
        codes, unique_ids, order = _factorize_ids(ids)
        shapes = self._shapes(unique_ids)
        pair_offset = _BOUNDARY_ID + 1 + len(self._own_rows)
        row_idx = self._own_rows.get_indexer(unique_ids)
        class_idx = self._own_classes.get_indexer(unique_ids)
        first_rows = np.where(row_idx < 0, shapes, _BOUNDARY_ID + 1 + row_idx)
        grid_row, grid_col = np.divmod(unique_ids, self._side)
        embedding_rows = np.column_stack(
            [first_rows, pair_offset + grid_row, pair_offset + self._side + grid_col]
        )
        classes = np.where(class_idx < 0, shapes, NUM_SHAPES + class_idx)
        paths, starts, depths = self._ways(unique_ids)

        doc_idx = np.repeat(np.arange(len(lengths)), lengths)
        positions = np.arange(len(ids)) + doc_idx * reach
        padded_size = (
            (len(ids) + len(lengths) * reach) // _STRIP_TOKENS + 1
        ) * _STRIP_TOKENS
        packed = np.full(padded_size + 2 * reach, len(unique_ids))
        packed[positions + reach] = codes
        padding_row = pair_offset + 2 * self._side
        inputs = np.vstack(
            [embedding_rows, [_BOUNDARY_ID, padding_row, padding_row]]
        ).take(packed, axis=0)
        inputs = sliding_window_view(inputs, _STRIP_TOKENS + 2 * reach, axis=0)[
            ::_STRIP_TOKENS
        ].swapaxes(1, 2)
        target_codes = packed[reach : reach + padded_size].reshape(-1, _STRIP_TOKENS)
        targets, starts, depths = (
            np.pad(values, (0, 1), constant_values=pad_value).take(target_codes)
            for values, pad_value in ((classes, NO_TARGET), (starts, 0), (depths, 0))
        )
        return _NetworkInputs(
            inputs, targets, starts, depths, paths, positions, positions.take(order)
        )


def _average_weight_block(block: pa.Table) -> pa.Table:
    """Average the per-partition replicas of a weight block, weighted by word count."""
    replicas = (
        flatten_binary_column(block["weights"].combine_chunks())[0]
        .view(np.float32)
        .reshape(len(block), -1)
    )
    mean = np.average(replicas, axis=0, weights=block["words"].to_numpy()).astype(
        np.float32
    )
    return pa.table({"block": block["block"][:1], "weights": [mean.tobytes()]})


@dataclass(frozen=True)
class Predictor:
    """The model state that tasks need: broadcast :class:`WordCodes`, a network and its weights."""

    codes: Broadcast
    network: WindowNetwork
    weights: np.ndarray

    def trained_on(
        self, encoded: DataFrame, learning_rate: float, seed: int
    ) -> "Predictor":
        """Run one round of parameter mixing: train on each partition, then average the weights by word count."""

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            optimizer = RmsProp(self.weights, learning_rate)
            rng = np.random.default_rng(seed)
            n_words = 0
            for chunk, ids in self.codes.value.frequencies.decode(batches):
                sequences = self.codes.value.strips(
                    ids, chunk["n_words"].to_numpy(), self.network.reach
                )
                n_words += len(ids)
                minibatches = sequences.batches(rng.permutation(len(sequences.inputs)))
                for gradient in self.network.gradients(optimizer.weights, minibatches):
                    optimizer.step(gradient)
            if n_words:
                bounds = np.append(
                    np.arange(0, len(self.weights), _WEIGHTS_PER_BLOCK),
                    len(self.weights),
                )
                blocks = to_binary_column(optimizer.weights, bounds)
                yield pa.record_batch(
                    {
                        "block": bounds[:-1],
                        "weights": blocks,
                        "words": np.full(len(blocks), n_words),
                    }
                )

        replicas = encoded.mapInArrow(
            train_partition, "block long, weights binary, words long"
        )
        mean = (
            replicas.groupBy("block")
            .applyInArrow(_average_weight_block, "block long, weights binary")
            .toArrow()
        )
        weights = np.frombuffer(
            b"".join(mean.sort_by("block")["weights"].to_pylist()), np.float32
        )
        return replace(self, weights=weights) if len(weights) else self

    def log_probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log-probability of each word in the texts, given its left and right context."""
        codes: WordCodes = self.codes.value
        sequences = codes.strips(ids, lengths, self.network.reach)
        class_log_probs, queries = self.network.classify(
            self.weights, sequences.inputs, sequences.targets
        )
        word_log_probs = class_log_probs + self.network.follow(
            self.weights, queries, sequences.ways_by_depth()
        )
        is_unseen = pd.Index(ids).isin(codes.frequencies.bounds[1:] - 1)
        return word_log_probs[sequences.places] - is_unseen * np.log(
            codes.frequencies.unseen
        )

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the sum of :meth:`log_probabilities` for each encoded text."""
        for chunk, ids in self.codes.value.frequencies.decode(batches):
            lengths = chunk["n_words"].to_numpy()
            doc_idx = np.repeat(np.arange(len(chunk)), lengths)
            sums = np.bincount(
                doc_idx, self.log_probabilities(ids, lengths), len(chunk)
            ).astype(np.float64)
            yield chunk.select(["row", "doc_id", "n_words"]).append_column(
                "log_likelihood", pa.array(sums)
            )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A vocabulary and a predictor. The training ``corpus`` is retained in ``encoded`` form for reuse in scoring."""

    vocabulary: Vocabulary
    predictor: Predictor
    corpus: DataFrame
    encoded: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        epochs: int = 1,
        rounds_per_epoch: int = 3,
        learning_rate: float = 0.01,
        unseen_words: int = 1 << 21,
        dedicated_rows: int = 1024,
        dedicated_classes: int = 32,
        seed: int = 0,
        broadcast_words: int = 1 << 21,
    ) -> "MaskedLanguageModel":
        """Build a vocabulary from ``docs``, then train on every word for ``epochs`` epochs.

        Weights are averaged ``rounds_per_epoch`` times per epoch, each time after a different subset of the
        documents. Smoothing reserves mass for ``unseen_words`` out-of-vocabulary words, which are all
        equally likely if the corpus has no words. Up to ``broadcast_words`` of the most frequent words are
        broadcast, purely to avoid joining them. Duplicate rows are counted each time they occur.
        """
        ship_library(docs.sparkSession)
        vocabulary = Vocabulary.of(docs, unseen_words, broadcast_words)
        top_ids = vocabulary.most_frequent(max(dedicated_rows, dedicated_classes))
        encoded = vocabulary.encode(docs)
        codes = WordCodes(
            vocabulary.frequencies,
            top_ids[:dedicated_rows],
            top_ids[:dedicated_classes],
        )
        predictor = Predictor(
            docs.sparkSession.sparkContext.broadcast(codes), *codes.untrained(seed)
        )
        for step in range(epochs * rounds_per_epoch):
            subset = encoded.where(
                F.pmod("tag", F.lit(rounds_per_epoch)) == step % rounds_per_epoch
            )
            predictor = predictor.trained_on(
                subset, learning_rate / (step + 1) ** 0.5, seed + step
            )
        return cls(vocabulary, predictor, docs, encoded)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, the pseudo ``log_likelihood`` and ``perplexity`` for every row.

        Uses natural logarithms; lower perplexity means more typical text. A text without words has
        log-likelihood 0 and null perplexity. Row order is preserved.
        """
        encoded = self.encoded if docs is self.corpus else self.vocabulary.encode(docs)
        scores = encoded.mapInArrow(
            self.predictor.score,
            "row long, doc_id long, n_words long, log_likelihood double",
        )
        # Materialize first, because a global sort evaluates its input twice.
        scores = materialize(scores).orderBy("row").drop("row")
        return scores.withColumn(
            "perplexity", F.exp(-F.try_divide("log_likelihood", "n_words"))
        )
