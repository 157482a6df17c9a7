"""Batch encoding with the `tokenizers` library, deduplicating words so that each is encoded only once."""

import json
import os
import string
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfspark.llm.batches import to_binary_array, sizes_to_offsets, to_utf8_buffer

# UTF-8 lead bytes that never start a whitespace character. Non-ASCII whitespace starts with C2 or E1 to E3.
_IS_VISIBLE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_WORDS_PER_PHRASE = 64
_PHRASES_PER_CALL = 256


class SubwordEncoder:
    """Batch encoder whose output exactly matches tokenizing each full text without special tokens.

    A byte-level tokenizer never merges across word boundaries, so texts are split there and only distinct words are
    encoded. Other tokenizers receive the texts unsplit. Special token strings are treated as ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        # Each task has one core. The library's threads would only contend for other tasks' cores, each with a cache.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(json.loads(tokenizer_json))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs as little-endian uint32, and each text's offsets into them."""
        if self._token_bytes is None:
            return self._encode_each(texts)
        data, text_offsets = to_utf8_buffer(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        packed_ids, packed_offsets = to_utf8_buffer(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            packed_ids.view("<u4"),
            packed_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and exclusive end as character offsets into the concatenated texts."""
        data, text_offsets = to_utf8_buffer(texts)
        byte_to_char = sizes_to_offsets(data & 0xC0 != 0x80)
        if self._token_bytes is not None:
            byte_offsets = sizes_to_offsets(self._token_bytes.take(self.ids(texts)[0]))
            return (
                byte_to_char[byte_offsets[:-1] + 1] - 1,
                byte_to_char[byte_offsets[1:]],
            )

        offsets = [
            self._tokenizer.encode(text, add_special_tokens=False).offsets
            for text in texts.to_pylist()
        ]
        start, end = (
            np.array(list(chain.from_iterable(offsets)), np.int64).reshape(-1, 2).T
        )
        text_idx = np.repeat(np.arange(len(texts)), list(map(len, offsets)))
        text_start = byte_to_char[text_offsets[text_idx]]
        text_end = byte_to_char[text_offsets[text_idx + 1]]
        # Tokenizers that trim offsets can produce empty spans; widen these to the character at that position.
        start = np.minimum(text_start + start, text_end - 1)
        return start, np.maximum(text_start + end, start + 1)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's packed token IDs.

        Per-call overhead exceeds the cost of a word, so a word with a leading space is encoded with the previous one.
        """
        data, offsets = to_utf8_buffer(words)
        starts = offsets[:-1]
        second_bytes = data.take(offsets[:-1] + 1, mode="clip")
        has_space = (
            (data[starts] == ord(" "))
            & (np.diff(offsets) > 1)
            & _IS_VISIBLE_LEAD_BYTE[second_bytes]
        )
        has_space[::_WORDS_PER_PHRASE] = False
        ids, _ = self._encode_each(
            to_binary_array(data, np.append(starts[~has_space], len(data))).view(
                pa.string()
            )
        )
        return to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes.take(ids)), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks, sizes = [np.empty(0, "<u4")], []
        for batch in batched(texts.to_pylist(), _PHRASES_PER_CALL):
            batch_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            id_chunks.append(np.fromiter(chain.from_iterable(batch_ids), "<u4"))
            sizes += map(len, batch_ids)
        return np.concatenate(id_chunks), sizes_to_offsets(sizes)


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokenizer always splits, regardless of the wider context."""
    is_boundary = np.zeros(len(data) + 1, bool)
    next_is_visible = _IS_VISIBLE_LEAD_BYTE[data[1:]]
    next_is_visible[
        text_offsets[(text_offsets > 0) & (text_offsets < len(data))] - 1
    ] = False
    ends_line = (data[:-1] == ord("\n")) & next_is_visible
    is_boundary[:-2] = (data[:-1] == ord(" ")) & next_is_visible | ends_line
    is_boundary[1:-1] |= ends_line | _IS_LETTER[data[:-1]] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _bytes_per_token(config: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by ID, or None if this is not a plain byte-level tokenizer."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or config.get("post_processor")
        )
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in config.get("added_tokens", []))
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
    )
    if not is_plain_byte_level:
        return None
    return np.bincount(
        list(model["vocab"].values()), list(map(len, model["vocab"]))
    ).astype(np.int32)
