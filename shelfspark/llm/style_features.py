"""Writing style features that are independent of topic and language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from shelfspark.llm.batches import to_list_array, batched_udf
from shelfspark.llm.columns import whole_text

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "punctuation": ".,;:'\"()-",
    "exclamations": "!?",
    "separators": "|/\\_~",
    "symbols": "#$%&*+<=>@[]^`{}",
}
FEATURES = (
    *_CHARACTER_CLASSES,
    "echoed_words",
    "reused_words",
    "repeated_phrases",
    "repeated_lines",
    "is_blank",
)

_CLASS_MEMBERSHIP = np.array(
    [
        np.isin(np.arange(256), list(chars.encode()))
        for chars in _CHARACTER_CLASSES.values()
    ],
    float,
)
_WINDOW_WORDS = 50
_CHUNK_BYTES = 2**20
# Odd multiplier for hashing several word IDs into one 64-bit key: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def style_features(text: Column | str) -> Column:
    """Return a feature vector in `FEATURES` order. Each value is the square root of a ratio over the whole text.

    The square root approximately stabilizes the variance across small and large ratios.
    """

    def featurize_batch(texts: pa.Array) -> pa.Array:
        values = np.array(
            list(
                map(
                    _extract_features,
                    texts.cast(pa.binary()).to_pylist(),
                    _encode_words(texts),
                )
            ),
            np.float32,
        )
        return to_list_array(
            np.arange(len(texts) + 1) * len(FEATURES), np.sqrt(values).ravel()
        )

    return batched_udf("ARRAY<FLOAT>", featurize_batch)(whole_text(text))


def _encode_words(texts: pa.Array) -> list[np.ndarray]:
    """Dictionary-encode each text's words as integer IDs, which use far less memory than Python objects."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    word_ids = words.flatten().dictionary_encode().indices.to_numpy().astype(np.uint64)
    return np.split(word_ids, words.offsets.to_numpy()[1:-1])


def _extract_features(text: bytes, words: np.ndarray) -> list[float]:
    data = np.frombuffer(text, np.uint8)
    lines = [line for line in text.splitlines() if line.strip()]
    chunks = (
        data[start : start + _CHUNK_BYTES]
        for start in range(0, len(data) + 1, _CHUNK_BYTES)
    )
    num_words = max(len(words), 1)
    # Measure lexical diversity in fixed-size windows, since over a whole text it decreases with length.
    window_ids = np.arange(len(words), dtype=np.uint64) // _WINDOW_WORDS
    return [
        *(
            _CLASS_MEMBERSHIP
            @ sum(np.bincount(chunk, minlength=256) for chunk in chunks)
            / max(len(text), 1)
        ),
        np.count_nonzero(words[1:] == words[:-1]) / num_words,
        _count_duplicates(window_ids * _HASH_MULTIPLIER + words) / num_words,
        _count_duplicates(
            (words[:-2] * _HASH_MULTIPLIER + words[1:-1]) * _HASH_MULTIPLIER + words[2:]
        )
        / num_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        not len(words),
    ]


def _count_duplicates(keys: np.ndarray) -> int:
    """Count duplicate keys, excluding first occurrences. Sorts `keys` in place."""
    keys.sort()
    return np.count_nonzero(keys[1:] == keys[:-1])
