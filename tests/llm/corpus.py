"""Small corpora shared by all operator tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfspark.llm.inputs import SCHEMAS
from shelfspark.llm.quality_rules import COMMON_WORDS
from tests.support import create_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er ing".split()

# Output and intermediate column names used by the operators, plus one name that requires quoting.
CONFLICTING_COLUMNS = """row node id count ids n_tokens pieces tie salt rank length kept N_WORDS secrets redacted features
    is_trusted sections name counts component_id digest copies token host verdict page won n_email a.b""".split()


def generate_prose(num_words: int, seed: int, lang: str = "en") -> str:
    """Generate synthetic sentences in which about a third of the words are stop words of the given language."""
    rng = Random(seed)
    stop_words = COMMON_WORDS[lang]
    words = []
    for _ in range(num_words):
        if rng.random() < 0.33:
            (word,) = rng.choices(
                stop_words, [1 / rank for rank in range(1, len(stop_words) + 1)]
            )
        else:
            word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        starts_sentence = not words or "." in words[-1]
        separator = rng.choice([" "] * 20 + [", ", ". ", ".\n"])
        words.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(words).rstrip()


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows with null, empty, blank and very long text, unusual characters, duplicate rows/IDs."""
    texts = [
        *(
            None,
            "",
            " \t\n",
            "a",
            "Two words",
            "one two three",
            "ÀB ÀB àb\x0bAB\x0cab\x1cab",
        ),
        *(
            "it's  they're\n\n\n  we'll \t'd 12 345.6",
            "naïve café 東京　タワー \xa0x  y \x85z 😀 👩‍👩‍👧 \x00",
        ),
        *(
            "<|endoftext|> stays text",
            "line\r\nline\r\n\nline\n \n \n#*$%&|<> ",
            "x" * 5000,
            "la " * 400,
        ),
        *(
            generate_prose(60, 1),
            generate_prose(60, 1),
            generate_prose(700, 2),
            generate_prose(60_000, 3),
        ),
    ]
    id_edge_cases = [
        (13, texts[13]),
        (3, generate_prose(90, 4)),
        (None, generate_prose(80, 5)),
        (None, None),
        (-(2**63), "least"),
    ]
    return [*enumerate(texts), *id_edge_cases]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    lang: str | None = "en",
) -> DataFrame:
    records = [
        (doc_id, text, lang, None, text and len(text) or None) for doc_id, text in rows
    ]
    return create_df(spark, SCHEMAS["documents"], records)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, edge_case_rows())).repartition(3)


def assert_rows_equal_unordered(actual: Iterable, expected: Iterable) -> None:
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
