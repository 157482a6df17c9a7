"""Parse stored search API responses into book records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_json,
    get,
    grouping,
    lit,
    min_by,
    posexplode,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfspark.functions.books import AUTHOR_SEPARATOR, work_id
from shelfspark.functions.fetches import fetch_failure_reason, fetch_succeeded
from shelfspark.functions.json_values import STRING_ONLY, filter_strings
from shelfspark.functions.numbers import parse_integer
from shelfspark.operators.frames import evaluate_once, union_all, with_parsed_json

# Subjects to search when none are specified.
DEFAULT_SUBJECTS = ("fiction", "science", "history", "fantasy", "mystery")
ALL_SUBJECTS = ("*",)
DOCS_PER_RESPONSE = 50
SUBJECTS_PER_RECORD = 10

RECORD_ORDER = ("response_id", "doc_pos")

_HIT_SCHEMA = f"""STRUCT<
    title: {STRING_ONLY},
    author_name: ARRAY<{STRING_ONLY}>,
    first_publish_year: VARIANT,
    subject: ARRAY<{STRING_ONLY}>,
    key: {STRING_ONLY}
>"""
_UNTYPED_HIT_SCHEMA = "title VARIANT, author_name VARIANT, first_publish_year VARIANT, subject VARIANT, key VARIANT"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def filter_by_subjects(
    responses: DataFrame, subjects: Sequence[str] | None = None
) -> DataFrame:
    """Filter responses by subject. None or empty uses `DEFAULT_SUBJECTS`; `ALL_SUBJECTS` disables the filter."""
    subjects = tuple(subjects or DEFAULT_SUBJECTS)
    return (
        responses
        if subjects == ALL_SUBJECTS
        else responses.filter(col("subject").isin(*subjects))
    )


def parse_responses(responses: DataFrame, limit: int = DOCS_PER_RESPONSE) -> DataFrame:
    """Parse the first `limit` search hits of each response into `docs`, or set a failure `reason`.

    The raw body is retained only for failed responses.
    """
    json_text = when(fetch_succeeded(), col("body"))
    fallback_is_json, fallback_docs = _parse_with_duplicate_keys(json_text)
    parsed = evaluate_once(
        with_parsed_json(responses, json_text, f"STRUCT<docs: ARRAY<{_HIT_SCHEMA}>>"),
        docs=when(col("is_json"), col("parsed.docs")).when(
            fallback_is_json, fallback_docs
        ),
        is_json=col("is_json") | fallback_is_json,
    )
    parse_error = when(col("body").isNull(), "no_body").when(
        ~col("is_json"), "bad_json"
    )
    reason = coalesce(
        fetch_failure_reason(), parse_error.when(col("docs").isNull(), "no_docs")
    )
    body = when(col("reason").isNotNull(), col("body"))
    return parsed.withColumn("reason", reason).select(
        "response_id",
        "subject",
        "status",
        "reason",
        body.alias("body"),
        F.slice("docs", 1, limit).alias("docs"),
    )


def flatten_search_hits(parsed: DataFrame) -> DataFrame:
    """Return one flat API record per search hit with a title, without deduplicating or normalizing."""
    hits = parsed.select(
        "response_id", "subject", posexplode("docs").alias("index", "doc")
    )
    year = col("doc.first_publish_year")
    records = hits.withColumn("names", filter_strings(col("doc.author_name"))).select(
        "response_id",
        (col("index") + 1).alias("doc_pos"),
        "subject",
        col("doc.title").cast("string").alias("title"),
        when(size("names") > 0, array_join("names", AUTHOR_SEPARATOR)).alias("author"),
        when(
            schema_of_variant(year).isin("BIGINT", "STRING"),
            parse_integer(year.cast("string")),
        ).alias("year"),
        F.slice(filter_strings(col("doc.subject")), 1, SUBJECTS_PER_RECORD).alias(
            "subjects"
        ),
        col("doc.key").cast("string").alias("ol_id"),
    )
    return records.filter(col("title") != "")


def get_failed_responses(parsed: DataFrame) -> DataFrame:
    """Return failed requests and unparsable responses with their failure reasons."""
    return parsed.filter(col("reason").isNotNull()).drop("docs")


def subject_yield(responses: DataFrame, records: DataFrame) -> DataFrame:
    """Count each searched subject's records, distinct works, exclusive works and works it returned first."""
    per_subject = records.groupBy(work_id().alias("work"), "subject").agg(
        count("*").alias("records"), F.min(struct(*RECORD_ORDER)).alias("first_record")
    )
    # Grouping sets produce one row per (work, subject) and one per work in a single pass over the responses.
    rollup = per_subject.groupingSets(
        [["work", "subject"], ["work"]], "work", "subject"
    ).agg(
        (grouping("subject") == 1).alias("overall"),
        min_by("subject", "first_record").alias("finder"),
        F.sum("records").alias("records"),
        count("*").alias("subjects"),
    )
    combined = union_all(
        [rollup.drop("subject"), responses.select(col("subject").alias("finder"))]
    )
    is_detail = ~col("overall")
    is_total = col("overall")
    has_work_id = col("work").isNotNull()
    return combined.groupBy(col("finder").alias("subject")).agg(
        count_if(is_total.isNull()).alias("responses"),
        F.sum(when(is_detail, col("records")).otherwise(0)).alias("records"),
        F.sum(when(is_detail & ~has_work_id, col("records")).otherwise(0)).alias(
            "without_id"
        ),
        count_if(is_detail & has_work_id).alias("works"),
        count_if(is_total & has_work_id & (col("subjects") == 1)).alias(
            "exclusive_works"
        ),
        count_if(is_total & has_work_id).alias("first_found"),
    )


def _parse_with_duplicate_keys(json_text: Column) -> tuple[Column, Column]:
    """Parse a body with a slower fallback parser that keeps the last value of a duplicate key.

    Return whether the body is a single JSON value, and its search hits. As in `with_parsed_json`, the text's hash is
    appended as a sentinel to detect trailing content.
    """
    sentinel = xxhash64(json_text).cast("string")
    elements = from_json(
        concat(lit("["), json_text, lit(","), sentinel, lit("]")),
        "ARRAY<STRING>",
        _STRICT_JSON_OPTIONS,
    )
    hits = from_json(json_text, "docs ARRAY<STRING>", _STRICT_JSON_OPTIONS)["docs"]
    typed_hits = transform(
        hits,
        lambda hit: from_json(hit, _UNTYPED_HIT_SCHEMA, _STRICT_JSON_OPTIONS).try_cast(
            _HIT_SCHEMA
        ),
    )
    return get(elements, 1).eqNullSafe(sentinel), typed_hits
