"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token ids are packed into one binary value per text, as little-endian unsigned 32-bit integers. Training data loaders
can memory-map this format, and it is much cheaper to transfer than an array. Use `unpack_ids` to get an array.
"""

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    conv,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from shelfspark.functions.text import WHITESPACE
from shelfspark.llm.batches import batched_udf
from shelfspark.llm.columns import whole_text
from shelfspark.llm.inputs import broadcast_vocabulary

# The pre-tokenization pattern published with the GPT-2 vocabulary. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 16_384

# In SPLIT_PATTERN, \s means Unicode whitespace. Python's \s matches four additional control characters.
_SAFE_BOUNDARY_RE = re.compile(f"[{WHITESPACE}][^{WHITESPACE}]")


def encode(
    docs: DataFrame,
    ranks_path: str,
    text: Column | str = "text",
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Tokenize the full text, adding `ids` and `n_tokens`. Null or empty text has no tokens. Uses no special tokens."""
    get_codec = broadcast_vocabulary(docs.sparkSession, ranks_path, _Codec)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                get_codec().encode(doc_text, chunk_chars)
                for doc_text in texts.to_pylist()
            ],
            pa.binary(),
        )

    encoded_df = docs.withColumn(
        "ids", batched_udf("BINARY", encode_batch)(whole_text(text))
    )
    return encoded_df.withColumn("n_tokens", expr("octet_length(ids) DIV 4"))


def decode(df: DataFrame, ranks_path: str, ids: Column | str = "ids") -> DataFrame:
    """Decode token ids into a binary `decoded` column. Null ids give empty bytes.

    The output is binary because a token sequence may start or end mid-character. An unknown id fails the job.
    """
    get_codec = broadcast_vocabulary(df.sparkSession, ranks_path, _Codec)

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        return pa.array(
            list(map(get_codec().decode, packed_ids.to_pylist())), pa.binary()
        )

    return df.withColumn(
        "decoded", batched_udf("BINARY", decode_batch)(coalesce(ids, lit(b"")))
    )


def unpack_ids(ids: Column | str) -> Column:
    """Convert packed token ids to an array of longs."""
    big_endian = regexp_replace(F.hex(ids), "(..)(..)(..)(..)", "$4$3$2$1")
    return transform(
        regexp_extract_all(big_endian, lit(".{8}"), 0),
        lambda id_: conv(id_, 16, 10).cast("long"),
    )


def split_on_token_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text into chunks of about `chunk_chars` characters without changing its tokenization.

    A split pattern match always starts at the last whitespace before a non-whitespace character, and earlier matches
    do not depend on the text after that point.
    """
    start = 0
    while boundary := _SAFE_BOUNDARY_RE.search(text, start + max(chunk_chars, 1)):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Codec:
    def __init__(self, ranks_text: str):
        lines = (line.split() for line in ranks_text.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._words, self._spaces = (
            tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for pattern in (SPLIT_PATTERN, r"\s+")
        )

    def encode(self, text: str, chunk_chars: int) -> bytes:
        encoded_parts = []
        for chunk in split_on_token_boundaries(text, chunk_chars):
            # Trailing whitespace is a single match, and a long run would overflow the full pattern's regex stack.
            stripped = chunk.rstrip(WHITESPACE)
            for encoding, part in (
                (self._words, stripped),
                (self._spaces, chunk[len(stripped) :]),
            ):
                if part:
                    encoded_parts.append(
                        encoding.encode_to_numpy(part, disallowed_special=())
                        .astype("<u4")
                        .tobytes()
                    )
        return b"".join(encoded_parts)

    def decode(self, ids: bytes) -> bytes:
        return self._words.decode_bytes(np.frombuffer(ids, "<u4").tolist())
