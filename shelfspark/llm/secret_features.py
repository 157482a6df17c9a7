"""Vectorized tokenization and feature extraction for the secret tagger.

A token is a run of letters and digits, or any other single visible character. A string is a run of characters that
commonly appear in keys, and may contain several tokens.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfspark.llm.batches import to_binary_array, to_utf8_buffer

# Keywords and prefixes that indicate a secret, plus placeholders and other non-secrets found in similar positions.
_SECRET_KEYWORDS = """password passwd pwd pass passphrase secret token key apikey api access auth authorization bearer basic
    credential credentials private client session db begin end is ghp gho glpat xoxb xoxp sk live hf npm
    http https www com org id uuid version name path url null none true false env environ example your""".split()
_LEXICON = [*_SECRET_KEYWORDS, *string.punctuation]

# Patterns that indicate the file type: private key, configuration or source code.
_FILE_TYPE_PATTERNS = ("PRIVATE KEY-----", r"(?m)^[\w.]+ ?[=:]", r"(?m)[{};]$")

_LOWER, _UPPER, _DIGIT, _FOREIGN, _NOT_HEX = (1 << bit for bit in range(5))
_NUM_FLAG_COMBINATIONS = 32
_LENGTH_BUCKET_BOUNDS = (2, 4, 6, 9, 12, 16, 20, 28, 40)
_NUM_SHAPES = _NUM_FLAG_COMBINATIONS * (len(_LENGTH_BUCKET_BOUNDS) + 1)
_MAX_SWITCHES, _VOWEL_LEVELS = 7, 8
_NUM_WORD_IDS = 2 * (len(_LEXICON) + 1)

# A feature template reads one attribute of the token at an offset. It has one ID per value, plus one for padding.
_FEATURE_CARDINALITIES = {
    "shape": _NUM_SHAPES,
    "string": 2 * _NUM_SHAPES,
    "texture": (_MAX_SWITCHES + 1) * (_VOWEL_LEVELS + 1),
    "word": _NUM_WORD_IDS,
    "file": 2 * 2 ** len(_FILE_TYPE_PATTERNS),
}
_FEATURE_TEMPLATES = (
    *((attribute, 0) for attribute in _FEATURE_CARDINALITIES),
    *(("word", offset) for offset in (-4, -3, -2, -1, 1, 2)),
    *(("shape", offset) for offset in (-1, 1)),
)
FEATURE_COUNT = sum(
    _FEATURE_CARDINALITIES[attribute] + 1 for attribute, _ in _FEATURE_TEMPLATES
)


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_CHAR_FLAGS = (
    _LOWER * _byte_mask(string.ascii_lowercase)
    + _UPPER * _byte_mask(string.ascii_uppercase)
    + _DIGIT * _byte_mask(string.digits)
    + _FOREIGN * (np.arange(256) > 127)
    + _NOT_HEX * (_byte_mask(string.ascii_letters) & ~_byte_mask(string.hexdigits))
).astype(np.uint8)
_IS_VISIBLE = np.arange(256) > ord(" ")
_IS_VOWEL = _byte_mask("aeiouAEIOU")
_IS_IN_STRING = (_CHAR_FLAGS > 0) | _byte_mask("+/_-")
_LENGTH_TO_BUCKET = np.searchsorted(
    _LENGTH_BUCKET_BOUNDS, np.arange(_LENGTH_BUCKET_BOUNDS[-1] + 1), "right"
)


def detect_file_types(texts: pa.Array) -> np.ndarray:
    """Return a bitmask per text, with one bit set for each file type pattern that matches anywhere in it."""
    matches = [
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        for pattern in _FILE_TYPE_PATTERNS
    ]
    return 2 ** np.arange(len(matches)) @ matches


class TokenBatch:
    """The tokens of a batch of texts.

    `bounds` delimits each text's tokens. `starts` and `ends` are byte offsets relative to the token's own text.

    The texts may be chunks of files. `file_types` is the result of `detect_file_types` on the complete files.
    """

    def __init__(self, texts: pa.Array, file_types: np.ndarray):
        data, text_offsets = to_utf8_buffer(texts)
        positions = np.flatnonzero(_IS_VISIBLE.take(data))
        visible = data.take(positions)
        visible_offsets = np.searchsorted(positions, text_offsets)
        flags = _CHAR_FLAGS.take(visible)
        after_gap = np.append(np.diff(positions, prepend=-2) > 1, True)
        after_gap[visible_offsets] = True

        offsets = np.flatnonzero(_is_run_start(flags > 0, after_gap))
        token_starts = offsets[:-1]
        lengths = np.diff(offsets)
        self.bounds = np.searchsorted(offsets, visible_offsets)
        self.starts = positions[token_starts] - np.repeat(
            text_offsets[:-1], np.diff(self.bounds)
        )
        self.ends = self.starts + lengths

        begins_string = _is_run_start(_IS_IN_STRING.take(visible), after_gap)[offsets]
        char_classes = flags & (_LOWER | _UPPER | _DIGIT)
        switches = np.diff(char_classes, prepend=char_classes[:1]) != 0
        switches[token_starts] = False
        vowel_level = (
            _VOWEL_LEVELS * _count_per_run(_IS_VOWEL.take(visible), offsets) // lengths
        )
        word_ids = pc.index_in(
            pc.ascii_lower(to_binary_array(visible, offsets).view(pa.string())),
            pa.array(_LEXICON),
        )
        self._traits = {
            "shape": _compute_shapes(flags, offsets),
            "string": 2
            * _compute_shapes(flags, offsets[begins_string])[
                np.cumsum(begins_string[:-1]) - 1
            ]
            + begins_string[:-1],
            "texture": vowel_level * (_MAX_SWITCHES + 1)
            + np.minimum(_count_per_run(switches, offsets), _MAX_SWITCHES),
            "word": 2 * word_ids.fill_null(len(_LEXICON)).to_numpy()
            + after_gap[token_starts],
            "file": 2 * np.repeat(file_types, np.diff(self.bounds))
            + after_gap[token_starts],
        }

    def features(self) -> Iterator[np.ndarray]:
        """Yield every token's feature ID, one array per template. Templates never cross text boundaries."""
        base_id = 0
        for attribute, offset in _FEATURE_TEMPLATES:
            feature_ids = np.roll(self._traits[attribute], -offset) + np.intp(
                base_id + 1
            )
            for distance in range(abs(offset)):
                pad_indices = (
                    self.bounds + distance if offset < 0 else self.bounds - distance - 1
                )
                feature_ids[
                    pad_indices[(pad_indices >= 0) & (pad_indices < len(feature_ids))]
                ] = base_id
            yield feature_ids
            base_id += _FEATURE_CARDINALITIES[attribute] + 1


def _is_run_start(in_class: np.ndarray, after_gap: np.ndarray) -> np.ndarray:
    """Mark the start of each run of adjacent bytes in a character class. Every other byte is its own run."""
    is_start = after_gap.copy()
    is_start[1:-1] |= ~(in_class[1:] & in_class[:-1])
    return is_start


def _compute_shapes(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each run's shape ID, which combines its length bucket and character class flags."""
    return _LENGTH_TO_BUCKET.take(
        np.diff(offsets), mode="clip"
    ) * _NUM_FLAG_COMBINATIONS + np.bitwise_or.reduceat(flags, offsets[:-1])


def _count_per_run(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.add.reduceat(mask, offsets[:-1], dtype=np.int32)
