"""Detect and redact passwords, keys and tokens.

Three regexes catch the simple cases. A conditional random field (CRF) finds more by assigning each token a BIO tag
based on its shape, the surrounding words and the file type. The scan requires no shuffle.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    greatest,
    length,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from shelfspark.llm.batches import batched_udf, to_struct_array, to_utf8_buffer
from shelfspark.llm.columns import whole_text, with_struct_fields
from shelfspark.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf
from shelfspark.llm.secret_examples import generate_synthetic_examples
from shelfspark.llm.secret_features import FEATURE_COUNT, TokenBatch, detect_file_types

# Kind -> (regex, minimum value length). The full match is the span, and the capture group is the value to mask.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED_KIND = "tagged"
MASK = "[REDACTED]"

_KINDS = (*PATTERNS, TAGGED_KIND)
_PASSAGE_CHARS = 400
_CHUNK_BYTES = 2**20
_CONTEXT_BYTES = 2**14
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_FINDINGS_SCHEMA = "STRUCT<secrets: ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>, redacted: STRING>"

# (kind, start, end, value_start). In an assignment the value starts after the name; otherwise value_start == start.
Span = tuple[str, int, int, int]


def fit_tagger(docs: DataFrame, num_examples: int = 3000, seed: int = 0) -> Crf:
    """Train a tagger on `num_examples` synthetic labelled texts.

    They are generated from a hash-based sample of at most `num_examples` documents, using one passage from each.
    """
    sample_key = pmod(xxhash64(lit(seed), "doc_id", "text"), lit(2**53))
    start = 1 + sample_key % greatest(length("text") - _PASSAGE_CHARS, lit(1))
    passage = whole_text("text").substr(start.cast("int"), lit(_PASSAGE_CHARS))
    # Downsample first so that each task does not send a full-size sample of its own.
    downsampled = docs.filter(
        sample_key < 2**53 * min(1.0, 2 * num_examples / max(docs.count(), 1))
    )
    sample = (
        downsampled.select(sample_key.alias("draw"), passage.alias("passage"))
        .orderBy("draw")
        .limit(num_examples)
    )
    return train_tagger(
        list(
            generate_synthetic_examples(
                [row.passage for row in sample.collect()], num_examples, seed
            )
        )
    )


def train_tagger(examples: Sequence[tuple[str, str, str]]) -> Crf:
    """Train a tagger on (prefix, secret, suffix) examples. The secret is empty in negative examples."""
    texts = pa.array(["".join(parts) for parts in examples])
    tokens = TokenBatch(texts, detect_file_types(texts))
    secret_spans = np.cumsum(
        [
            [len(prefix.encode()), len(secret.encode())]
            for prefix, secret, _ in examples
        ],
        axis=1,
    )
    start, end = np.repeat(secret_spans, np.diff(tokens.bounds), axis=0).T
    is_outside = (tokens.starts < start) | (tokens.starts >= end)
    tags = np.select([is_outside, tokens.starts == start], [OUTSIDE, BEGIN], INSIDE)
    return fit_crf(list(tokens.features()), FEATURE_COUNT, tags, tokens.bounds)


def find_secrets(docs: DataFrame, tagger: Crf, mask: str = MASK) -> DataFrame:
    """Add `secrets` (spans in `text` as `kind`, `start`, `end`) and `redacted` (the masked text, null without spans).

    Offsets are in code points, and the end is exclusive. Spans are sorted by start, then by kind in `PATTERNS` order,
    with tagger spans last. An assignment's span includes its name, but only its value is masked. All regex spans are
    kept, even if they overlap; a tagger span is added unless the value of a regex span covers it. Null or empty text
    has no spans. Duplicate rows get the same result.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = _find_spans(texts, tagger)
        redacted = [None] * len(texts)
        for row, spans in enumerate(findings):
            if spans:
                redacted[row] = _mask_spans(texts[row].as_py(), spans, mask)
                findings[row] = sorted(
                    (span[:3] for span in spans),
                    key=lambda span: (span[1], _KINDS.index(span[0])),
                )
        return to_struct_array(
            secrets=pa.array(findings, _SPANS_TYPE),
            redacted=pa.array(redacted, pa.string()),
        )

    return with_struct_fields(
        docs, batched_udf(_FINDINGS_SCHEMA, scan_batch)(whole_text("text"))
    )


def redact_secrets(docs: DataFrame, tagger: Crf, mask: str = MASK) -> DataFrame:
    """Replace each contiguous range of secrets in `text` with `mask`. Other texts, including nulls, are unchanged."""
    findings = find_secrets(docs.select("text", struct("*").alias("row")), tagger, mask)
    return findings.select(
        col("row").withField("text", coalesce("redacted", "text")).alias("row")
    ).select("row.*")


def format_spans(spans: Column) -> Column:
    """Format spans as a string, such as "assign:9:17,hex:40:72"."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _find_spans(texts: pa.Array, tagger: Crf) -> list[list[Span]]:
    """Return each text's spans, sorted by value start."""
    findings = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        # Prefilter with Arrow's fast regex engine, so that only matching texts are searched for offsets.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            findings[row] += [
                (kind, *match.span(), match.start(1))
                for match in matches
                if len(match[1]) >= min_length
            ]
    for row, tagged_spans in _find_tagged_spans(texts, tagger):
        findings[row] += tagged_spans
    return [
        list(_drop_covered_spans(sorted(spans, key=lambda span: span[3])))
        for spans in findings
    ]


def _find_tagged_spans(
    texts: pa.Array, tagger: Crf
) -> Iterator[tuple[int, list[Span]]]:
    """Yield (row, spans) from the tagger. Tag in chunks to bound memory, merging spans at chunk boundaries."""
    binary_texts = texts.cast(pa.binary())
    file_types = detect_file_types(texts)
    chunk_starts = range(
        0, pc.max(pc.binary_length(binary_texts)).as_py() or 1, _CHUNK_BYTES
    )
    chunk_spans = np.hstack(
        [
            _tag_chunk(binary_texts, file_types, tagger, chunk_start)
            for chunk_start in chunk_starts
        ]
    )
    span_rows, starts, ends = chunk_spans[:, np.argsort(chunk_spans[0], kind="stable")]
    is_span_start = (
        (np.diff(span_rows, prepend=-1) > 0)
        | (starts != np.roll(ends, 1))
        | (starts % _CHUNK_BYTES > 0)
    )
    rows, row_offsets = np.unique(span_rows[is_span_start], return_index=True)
    byte_spans = np.column_stack(
        [starts[is_span_start], ends[np.roll(is_span_start, -1)]]
    )
    for row, spans in zip(rows.tolist(), np.split(byte_spans, row_offsets[1:])):
        continuations = np.flatnonzero(
            to_utf8_buffer(texts[row : row + 1])[0] & 0xC0 == 0x80
        )
        yield row, [
            (TAGGED_KIND, *span, span[0])
            for span in (spans - np.searchsorted(continuations, spans)).tolist()
        ]


def _tag_chunk(
    texts: pa.Array, file_types: np.ndarray, tagger: Crf, chunk_start: int
) -> np.ndarray:
    """Tag one chunk of each text, with surrounding context. Return the secrets' rows and start and end byte offsets."""
    context_start = max(chunk_start - _CONTEXT_BYTES, 0)
    chunk_end = chunk_start + _CHUNK_BYTES
    tokens = TokenBatch(
        pc.binary_slice(texts, context_start, chunk_end + _CONTEXT_BYTES), file_types
    )
    tags = tagger.viterbi(tagger.emissions(tokens.features()), tokens.bounds)
    secret_idx = np.flatnonzero(tags != OUTSIDE)
    is_span_start = (
        (tags[secret_idx] == BEGIN)
        | (np.diff(secret_idx, prepend=-2) > 1)
        | np.isin(secret_idx, tokens.bounds)
    )
    first_idx = secret_idx[is_span_start]
    last_idx = secret_idx[np.roll(is_span_start, -1)]
    starts, ends = np.clip(
        [
            context_start + tokens.starts[first_idx],
            context_start + tokens.ends[last_idx],
        ],
        chunk_start,
        chunk_end,
    )
    return np.array(
        [np.searchsorted(tokens.bounds, first_idx, "right") - 1, starts, ends]
    )[:, starts < ends]


def _drop_covered_spans(spans: Sequence[Span]) -> Iterator[Span]:
    max_end = 0
    for kind, start, end, value_start in spans:
        if kind != TAGGED_KIND or end > max_end:
            yield kind, start, end, value_start
        max_end = max(max_end, end)


def _mask_spans(text: str, spans: Sequence[Span], mask: str) -> str:
    unmasked_parts, cursor = [], 0
    for _, _, end, start in spans:
        if start > cursor or not unmasked_parts:
            unmasked_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*unmasked_parts, text[cursor:]])
