"""Token counts per field or section, computed by tokenizing the whole document once.

Tokenizing sections separately gives incorrect counts, because tokens can cross section boundaries. Instead, each
token's character span is joined to the sections it overlaps, and an attribution rule assigns tokens that overlap
several. The join runs within the document's row, so no tokens are shuffled.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    transform,
    when,
)

from shelfspark.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    batched_udf,
    to_struct_array,
)
from shelfspark.llm.columns import make_struct, whole_text
from shelfspark.llm.inputs import broadcast_vocabulary
from shelfspark.llm.subwords import SubwordEncoder

ATTRIBUTION_RULES = ("first", "last", "majority")

_BATCH_BYTES = 3 * 2**20
_COUNTS_SCHEMA = (
    "ARRAY<STRUCT<start: BIGINT, end: BIGINT, n_tokens: BIGINT, n_crossing: BIGINT>>"
)


def line_sections(text: Column | str) -> Column:
    """Split text into a `heading` (the first line) and one `paragraph` per later line, keeping trailing whitespace."""
    lines = regexp_extract_all(whole_text(text), lit(r"\A\z|\s*+[^\n]++\s*+|\s++"), 0)
    return transform(
        lines,
        lambda line, index: make_struct(
            name=when(index == 0, "heading").otherwise("paragraph"), text=line
        ),
    )


def field_sections(fields: Mapping[str, Column | str], separator: str = "\n") -> Column:
    """Build sections from named fields, such as a prompt and its answer, with `separator` sections between them.

    Null fields are treated as empty.
    """
    separator_section = make_struct(name=lit("separator"), text=lit(separator))
    sections = [
        make_struct(name=lit(name), text=whole_text(field))
        for name, field in fields.items()
    ]
    return array(
        *[section for field in sections for section in (separator_section, field)][1:]
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, sections: Column, rule: str = "majority"
) -> DataFrame:
    """Return one row per section: `doc_id`, zero-based `section`, `name`, `start`, `end`, `n_tokens` and `n_crossing`.

    `sections` is an array of (`name`, `text`) structs whose texts concatenate to the document. Offsets are in code
    points. `rule` assigns a token that overlaps several sections to the `first`, the `last`, or the one with the
    `majority` of its characters (the earliest on a tie), so section counts sum to the document's token count.
    `n_crossing` counts the tokens that overlap both this section and another, regardless of attribution.

    Empty sections have no tokens, and documents without sections produce no rows. Duplicate rows are each counted.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    get_encoder = broadcast_vocabulary(
        docs.sparkSession, tokenizer_path, SubwordEncoder
    )
    count_udf = batched_udf(
        _COUNTS_SCHEMA,
        lambda texts, sizes: _assign_tokens_to_sections(
            *get_encoder().spans(texts), sizes, rule
        ),
        _BATCH_BYTES,
    )
    texts = transform("sections.text", whole_text)
    counts = count_udf(array_join(texts, ""), transform(texts, length))
    return (
        docs.select("doc_id", coalesce(sections, array()).alias("sections"))
        .select("doc_id", col("sections.name").alias("name"), counts.alias("counts"))
        .select(
            "doc_id", posexplode(arrays_zip("name", "counts")).alias("section", "part")
        )
        .select("doc_id", "section", "part.name", "part.counts.*")
    )


def _assign_tokens_to_sections(
    start: np.ndarray, end: np.ndarray, section_sizes: pa.Array, rule: str
) -> pa.Array:
    """Count tokens per section. Offsets span the whole batch, so one sorted search joins all tokens and sections."""
    doc_offsets = sizes_to_offsets(pc.list_value_length(section_sizes).to_numpy())
    char_offsets = sizes_to_offsets(section_sizes.flatten().to_numpy())
    first_section, last_section = (
        np.searchsorted(char_offsets, pos, "right") - 1 for pos in (start, end - 1)
    )

    crossing_tokens = np.flatnonzero(first_section != last_section)
    num_spanned = (last_section - first_section + 1)[crossing_tokens]
    token_idx = np.repeat(crossing_tokens, num_spanned)
    section_idx = (
        first_section[token_idx]
        + np.arange(len(token_idx))
        - np.repeat(sizes_to_offsets(num_spanned)[:-1], num_spanned)
    )
    overlap = np.minimum(end[token_idx], char_offsets[section_idx + 1]) - np.maximum(
        start[token_idx], char_offsets[section_idx]
    )
    assignments = last_section if rule == "last" else first_section
    if rule == "majority":
        assignments[crossing_tokens] = section_idx[
            np.lexsort((section_idx, -overlap, token_idx))[
                sizes_to_offsets(num_spanned)[:-1]
            ]
        ]

    doc_starts = np.repeat(char_offsets[doc_offsets[:-1]], np.diff(doc_offsets))
    counts = to_struct_array(
        start=char_offsets[:-1] - doc_starts,
        end=char_offsets[1:] - doc_starts,
        n_tokens=np.bincount(assignments, minlength=len(doc_starts)),
        n_crossing=np.bincount(section_idx[overlap > 0], minlength=len(doc_starts)),
    )
    return to_list_array(doc_offsets, counts)
