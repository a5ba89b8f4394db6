"""Word segmentation using pretrained weights to decide which adjacent syllables to join."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from chatlake.errors import UnreadableInputError
from chatlake.sources.shipping import ship_library

MAX_WEIGHTS = 2_000_000
_FEATURES = ("bias", "chain", "left", "right", "pair", "before", "after")


class GapSegmenter:
    """Viterbi decoder that joins or splits at each syllable gap to maximize total weight. Ties split.

    In ``a b c d``, joining ``b`` and ``c`` scores ``bias`` plus the weights of ``left`` b, ``right`` c,
    ``pair`` "b c", ``before`` "a b" and ``after`` "c d". Two consecutive joins add the ``chain`` weight.
    """

    def __init__(self, weights: Mapping[str, Mapping[str, int]]):
        self._weights = [weights.get(feature, {}) for feature in _FEATURES]

    def __call__(self, text: str) -> list[str]:
        bias, chain, left, right, pair, before, after = (
            table.get for table in self._weights
        )
        tokens = text.split(" ")
        bigrams = [None, *map(" ".join, zip(tokens, tokens[1:])), None]

        # Best scores ending in a split or a join. Backpointers record whether the previous gap was joined.
        split_score = 0
        join_score = float("-inf")
        backpointers = []
        for gap in range(1, len(tokens)):
            weight = (
                bias("", 0)
                + left(tokens[gap - 1], 0)
                + right(tokens[gap], 0)
                + pair(bigrams[gap], 0)
            )
            weight += before(bigrams[gap - 1], 0) + after(bigrams[gap + 1], 0)
            chain_score = join_score + chain("", 0)
            backpointers.append((join_score > split_score, chain_score > split_score))
            split_score, join_score = (
                max(split_score, join_score),
                max(split_score, chain_score) + weight,
            )

        words = []
        end = len(tokens)
        is_joined = join_score > split_score
        for gap in range(len(tokens) - 1, 0, -1):
            if not is_joined:
                words.append(" ".join(tokens[gap:end]))
                end = gap
            is_joined = backpointers[gap - 1][is_joined]
        return [" ".join(tokens[:end]), *reversed(words)]


def make_segmenter_loader(weights: DataFrame) -> Callable[[], GapSegmenter]:
    """Broadcast (``feature``, ``context``, ``weight``) rows and return a segmenter loader for executors."""
    rows = (
        weights.select("feature", "context", "weight").limit(MAX_WEIGHTS + 1).collect()
    )
    if len(rows) > MAX_WEIGHTS:
        raise UnreadableInputError(
            f"a segmenter with over {MAX_WEIGHTS} weights is too large to broadcast"
        )
    weights_by_feature: dict[str, dict[str, int]] = {}
    for feature, context, weight in rows:
        weights_by_feature.setdefault(feature, {})[context] = weight
    ship_library(weights.sparkSession)
    broadcast_weights = weights.sparkSession.sparkContext.broadcast(weights_by_feature)
    return lambda: GapSegmenter(broadcast_weights.value)
