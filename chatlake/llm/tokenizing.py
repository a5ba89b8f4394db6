"""Tokenization and sentence boundary detection from a serialized ``tokenizers`` definition."""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from chatlake.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_column,
    flatten_binary_column,
    run_start_mask,
    ragged_arange,
    mix,
    sliding_uint64,
    lengths_to_offsets,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
_SENTENCE_END = re.compile(r"[.!?…。！？][\"')\]]*$")

# A cache entry is 64 bytes: a word of up to 23 bytes, its length, and up to ten token ids stored as id + 1.
_KEY_BYTES, _CACHED_IDS, _CACHE_BITS = 23, 10, 21
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_WORDS_PER_BATCH = 1 << 14
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def _encodes_word_by_word(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where no token spans a word and the following space."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition["model"].get("type") == "BPE"
        and not definition["model"].get("continuing_subword_prefix")
        and not definition["model"].get("end_of_word_suffix")
        and not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in definition.get("added_tokens", [])
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of each space or line feed known not to follow whitespace."""
    separator_positions = np.flatnonzero((data[2:] == 32) | (data[2:] == 10)) + 2
    prev_bytes = data[separator_positions - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[separator_positions] = (prev_bytes > 32) & (
        (prev_bytes < 128)
        | ~np.isin(data[separator_positions - 2], _UNICODE_SPACE_PENULTIMATE_BYTES)
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Produces the same ids as the underlying tokenizer, without special tokens, truncation or padding.

    When words can be encoded independently, most are served from a fixed-size cache. Entries are
    keyed by the full word, so a hash collision causes a cache miss, never a wrong result.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_word_by_word(json.loads(definition))
        self._cache = np.zeros((1 << _CACHE_BITS, 8), np.uint64)

        ids = range(max(self._tokenizer.get_vocab().values()) + 1)
        self._token_bytes = np.array(
            [len(self._tokenizer.id_to_token(token_id) or "") for token_id in ids]
        )
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        token_texts = [self._tokenizer.decode([token_id]) for token_id in ids]
        self._ends_line = np.array([text.endswith("\n") for text in token_texts])
        self._ends_sentence = np.array(
            [bool(_SENTENCE_END.search(text)) for text in token_texts]
        )
        # Other tokenizers drop the spaces between words, so any token may start a word.
        self._begins_word = np.array(
            [text.startswith(" ") or not self._by_word for text in token_texts]
        )

    def _plain(self, texts: pa.Array) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        return [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]

    def _encode_words(
        self, data: np.ndarray, lengths: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word token counts for consecutive words, given their byte lengths and text indices."""
        starts = lengths_to_offsets(lengths)[:-1]
        packed_grams = sliding_uint64(data)
        keys = [
            packed_grams.take(starts + offset, mode="clip")
            & _LOW_BYTE_MASKS.take(lengths - offset, mode="clip")
            for offset in (0, 8, 16)
        ]
        keys[2] = keys[2] << np.uint64(8) | np.minimum(lengths, 255).astype(np.uint64)
        slots = mix(
            (keys[2] * GOLDEN_RATIO_64 + keys[1]) * GOLDEN_RATIO_64 + keys[0]
        ).view(np.int64) & (len(self._cache) - 1)
        entries = self._cache.take(slots, axis=0)
        is_miss = (
            (entries[:, 0] != keys[0])
            | (entries[:, 1] != keys[1])
            | (entries[:, 2] != keys[2])
        )
        entries[is_miss] = 0
        cached_ids = entries.view(TOKEN_ID_DTYPE)[:, -_CACHED_IDS:].ravel()
        occupied_indices = np.flatnonzero(cached_ids != 0)
        counts = np.bincount(occupied_indices // _CACHED_IDS, minlength=len(lengths))

        # Encode each text's cache misses as one string, then assign the tokens back to words by byte length.
        miss_indices = np.flatnonzero(is_miss)
        miss_offsets = lengths_to_offsets(lengths[miss_indices])
        miss_texts = to_binary_column(
            data[np.repeat(is_miss, lengths)],
            miss_offsets[np.append(run_start_mask(text_indices[miss_indices]), True)],
        )
        new_ids = np.concatenate(
            [np.empty(0, TOKEN_ID_DTYPE), *self._plain(miss_texts)]
        )
        counts[miss_indices] = np.diff(
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[new_ids]), miss_offsets
            )
        )

        new_entries = np.zeros((len(miss_indices), 8), np.uint64)
        new_entries[:, :3] = np.column_stack([key[miss_indices] for key in keys])
        id_columns = np.minimum(ragged_arange(counts[miss_indices]) - _CACHED_IDS, -1)
        new_entries.view(TOKEN_ID_DTYPE)[
            np.repeat(np.arange(len(miss_indices)), counts[miss_indices]), id_columns
        ] = (new_ids + 1)
        is_cacheable = (lengths[miss_indices] <= _KEY_BYTES) & (
            counts[miss_indices] <= _CACHED_IDS
        )
        self._cache[slots[miss_indices[is_cacheable]]] = new_entries[is_cacheable]

        is_new = np.repeat(is_miss, counts)
        ids = np.empty(len(is_new), TOKEN_ID_DTYPE)
        ids[is_new], ids[~is_new] = new_ids, cached_ids[occupied_indices] - 1
        return ids, counts

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        data, offsets = flatten_binary_column(texts)
        if not self._by_word or not len(data):
            return self._plain(texts)
        word_bounds = _find_word_boundaries(data, offsets)
        encoded_batches = []
        first_word_indices = np.searchsorted(word_bounds, offsets)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(first_word_indices))
        for start in range(0, len(text_indices), _WORDS_PER_BATCH):
            batch_bounds = word_bounds[start : start + _WORDS_PER_BATCH + 1]
            encoded_batches.append(
                self._encode_words(
                    data[batch_bounds[0] : batch_bounds[-1]],
                    np.diff(batch_bounds),
                    text_indices[start:][:_WORDS_PER_BATCH],
                )
            )
        ids, counts = map(np.concatenate, zip(*encoded_batches))
        return np.split(ids, lengths_to_offsets(counts)[first_word_indices[1:-1]])

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the exclusive token offsets at which a sentence or line ends."""
        current_ids, next_ids = ids[:-1], ids[1:]
        is_end = self._ends_line[current_ids] | (
            self._ends_sentence[current_ids] & self._begins_word[next_ids]
        )
        return np.flatnonzero(is_end) + 1


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return one encoder per worker process, so its cache is reused across tasks."""
    return Encoder(definition)
