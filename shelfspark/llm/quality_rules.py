"""Rule-based quality filters: repetition counts and divergence from typical prose in a text's language.

Each text is summarized as two histograms, one of character classes and one of a language's common words. Both are
compared with that language's profile by Jensen-Shannon distance. All of this uses built-in per-row expressions, so no
Python runs on the executors and no words are shuffled.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_min,
    array_prepend,
    array_remove,
    coalesce,
    col,
    concat_ws,
    create_map,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    median,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from shelfspark.llm.columns import (
    ascii_lower,
    let,
    make_struct,
    total,
    whole_text,
    with_struct_fields,
)

# The most frequent words of each language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er".split(),
    "en": "the of and to a in is that it for was on with as be by this are at from he or an not".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec à il ne ou".split(),
    "it": "di e il la che in a per un del è non della le i si con una da al dei nel come più".split(),
    "nl": "de van het een en in is dat op te voor met zijn die niet aan er om ook als door maar bij naar".split(),
    "pt": "de a o que e do da em um para é com não uma os no se na por mais as dos como ao".split(),
}

# Each character is counted in the first class it matches. Unmatched characters are counted as symbols.
CHARACTER_CLASSES = {
    "letter": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "space": r"\s\p{Z}",
    "capital": r"\p{Lu}\p{Lt}",
    "punctuation": r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}""",
    "exclamation": "!?¡¿",
    "digit": r"\p{N}",
}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_NUM_SHARDS = 5
_UNKNOWN_LANGUAGE_CODES = ["", "mis", "mul", "und", "unknown", "zxx"]
_PROSE_CLASSES = ("letter", "space", "punctuation")
_MIN_PROSE_RATIO = 0.75


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality rules.

    Short texts have noisy histograms, so the squared distance limit for a histogram over n items is raised by
    `slack` / n. The common-word check is skipped for texts shorter than `min_words_to_compare`.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    character_distance: float = 0.15
    character_slack: float = 25.0
    word_distance: float = 0.25
    word_slack: float = 6.0
    min_words_to_compare: int = 50


@dataclass(frozen=True)
class LanguageProfile:
    """Reference distributions for typical prose in one language. The last bin of each covers everything not listed.

    `words` is empty for a language without a list of common words.
    """

    lang: str
    words: Sequence[str]
    word_shares: Sequence[float]
    class_shares: Sequence[float]


def fit_language_profiles(
    docs: DataFrame,
    common_words: Mapping[str, Sequence[str]] = COMMON_WORDS,
    thresholds: QualityThresholds = QualityThresholds(),
) -> list[LanguageProfile]:
    """Fit a profile for each language in the corpus, using its texts with at least `min_words` words.

    To tolerate dirty data, texts are sharded by hash and each frequency is the median across shards, so a heavily
    duplicated text skews only one shard. Character class frequencies are also medians within each shard. A language
    with too few distinct texts to populate most shards gets no profile. A language label without a word list may
    contain only junk, so only its texts that are mostly lowercase or caseless letters, spaces and punctuation are used.
    """
    max_vocab_size = max(map(len, common_words.values()))
    lang_words = create_map(
        *(
            lit(part)
            for lang, words in common_words.items()
            for part in (lang, list(words))
        )
    )
    lang_words = coalesce(
        try_element_at(lang_words, col("lang")), array().cast("ARRAY<STRING>")
    )
    labelled = docs.select(
        _normalized_language().alias("lang"), whole_text("text").alias("text")
    ).dropna(subset="lang")
    word_counts = let(
        lang_words,
        lambda vocabulary: _word_histogram(
            _count_common_words(_words("text"), common_words), vocabulary
        ),
    )
    histograms = with_struct_fields(
        labelled,
        make_struct(
            words=word_counts,
            classes=_normalize_counts(_char_class_histogram(col("text"))),
        ),
    )
    prose_ratio = sum(
        get("classes", list(CHARACTER_CLASSES).index(name)) for name in _PROSE_CLASSES
    )

    class_bins = range(len(CHARACTER_CLASSES) + 1)
    word_bins = range(max_vocab_size + 1)
    shards = (
        histograms.filter(total(col("words")) >= max(thresholds.min_words, 1))
        .filter(col("lang").isin(*common_words) | (prose_ratio >= _MIN_PROSE_RATIO))
        .groupBy("lang", pmod(xxhash64("text"), lit(_NUM_SHARDS)))
        .agg(
            _normalize_counts(
                array(*(F.sum(get("words", i)) for i in word_bins))
            ).alias("words"),
            # Round to bound the aggregation state of the exact median.
            array(*(median(F.round(get("classes", i), 3)) for i in class_bins)).alias(
                "classes"
            ),
        )
    )
    medians = shards.groupBy("lang").agg(
        F.count("*").alias("shards"),
        _normalize_counts(array(*(median(get("words", i)) for i in word_bins))).alias(
            "words"
        ),
        _normalize_counts(
            array(*(median(get("classes", i)) for i in class_bins))
        ).alias("classes"),
    )
    profile_rows = sorted(medians.filter(2 * col("shards") > _NUM_SHARDS).collect())
    return [
        LanguageProfile(
            row.lang, common_words.get(row.lang, []), row.words, row.classes
        )
        for row in profile_rows
    ]


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each `text`. Words are delimited by ASCII whitespace.

    - `n_words`, `word_chars`, `n_symbols`, and `n_dup_lines` (non-blank lines that duplicate an earlier line).
    - `n_repeat_words`: words covered by an n-gram that occurs more than once.
    - `base_failed`: the text has too few words or too many repeated words.
    - `nearest_lang`, `character_distance`, `word_distance`: the best-matching profile and the distances to it.
    - `kept`: the base rules pass and some profile is within the thresholds, so a wrong or null `lang` is tolerated. If
      `lang` names a language without fitted common words, only character classes are used and `word_distance` is null.
      If there are no profiles, only the base rules apply.

    Null or empty text gets zero counts and null distances, and fails. Rows, including duplicates, are evaluated
    independently.
    """

    def compute_metrics(text: Column, words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
        return make_struct(
            n_words=size(words),
            word_chars=length(concat_ws("", words)),
            n_symbols=length(regexp_replace(text, f"[^{_SYMBOLS}]+", "")),
            n_dup_lines=let(
                lines, lambda values: size(values) - size(array_distinct(values))
            ),
            n_repeat_words=_count_repeated_ngram_words(words, thresholds.window_words),
            nearest=_match_nearest_profile(text, words, profiles, thresholds),
        )

    def apply_thresholds(metrics: Column) -> Column:
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        counts = {name: metrics[name].cast("long") for name in names}
        is_repetitive = (
            100 * counts["n_repeat_words"]
            > thresholds.max_repeat_percent * counts["n_words"]
        )
        base_failed = (counts["n_words"] < thresholds.min_words) | is_repetitive
        diverges = coalesce(metrics["nearest"]["strain"] > 1, lit(False))
        nearest = {
            name: metrics["nearest"][name]
            for name in ("nearest_lang", "character_distance", "word_distance")
        }
        return make_struct(
            **counts, base_failed=base_failed, kept=~base_failed & ~diverges, **nearest
        )

    text_metrics = let(
        whole_text("text"),
        lambda text: let(_words(text), lambda words: compute_metrics(text, words)),
    )
    return with_struct_fields(docs, let(text_metrics, apply_thresholds))


def drop_rejected(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Filter to rows that pass `evaluate_quality`, leaving their columns unchanged."""
    evaluated = evaluate_quality(
        docs.select("text", "lang", struct("*").alias("row")), profiles, thresholds
    )
    return evaluated.filter("kept").select("row.*")


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two arrays that each sum to 1: 0 if identical, 1 if disjoint."""

    def compute_overlap(p: Column, q: Column) -> Column:
        return when(p * q > 0, p * log2(1 + q / p) + q * log2(1 + p / q)).otherwise(0.0)

    return sqrt(
        greatest(1 - total(zip_with(left, right, compute_overlap), 0.0) / 2, lit(0.0))
    )


def _match_nearest_profile(
    text: Column,
    words: Column,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds,
) -> Column:
    """Return the profile match with the lowest `strain`, the larger of its two distance-to-threshold ratios."""
    character_limit = sqrt(
        thresholds.character_distance**2
        + thresholds.character_slack / octet_length(text)
    )
    word_limit = sqrt(thresholds.word_distance**2 + thresholds.word_slack / size(words))

    def score_distances(distances: Column) -> Column:
        word_ratio = when(
            size(words) >= thresholds.min_words_to_compare,
            distances["words"] / word_limit,
        )
        return make_struct(
            strain=greatest(distances["characters"] / character_limit, word_ratio),
            word_distance=distances["words"],
            character_distance=distances["characters"],
            nearest_lang=distances["lang"],
        )

    def compare_to_profile(stats: Column, profile: Column) -> Column:
        word_frequencies = _normalize_counts(
            _word_histogram(stats["tally"], profile["words"])
        )
        distances = make_struct(
            lang=profile["lang"],
            characters=jensen_shannon_distance(
                stats["classes"], profile["class_shares"]
            ),
            words=when(
                stats["by_words"],
                jensen_shannon_distance(word_frequencies, profile["word_shares"]),
            ),
        )
        return let(distances, score_distances)

    def find_best_match(stats: Column) -> Column:
        # When the word check applies, exclude profiles with no word list so that the text cannot bypass it.
        candidates = F.filter(
            profiles_col,
            lambda profile: ~stats["by_words"] | (size(profile["words"]) > 0),
        )
        return array_min(
            transform(candidates, lambda profile: compare_to_profile(stats, profile))
        )

    profiles_col = _profiles_to_column(profiles)
    word_counts = _count_common_words(
        words, {profile.lang: profile.words for profile in profiles}
    )
    langs_with_words = [profile.lang for profile in profiles if profile.words]
    use_word_distance = coalesce(
        _normalized_language().isin(langs_with_words), lit(bool(langs_with_words))
    )
    text_stats = make_struct(
        classes=_normalize_counts(_char_class_histogram(text)),
        tally=word_counts,
        by_words=use_word_distance,
    )
    return when(size(words) > 0, let(text_stats, find_best_match))


def _normalized_language() -> Column:
    """Normalize `lang` to its lowercase primary subtag ('en' for 'EN' and 'en-US'), or null if it is unknown."""
    primary = ascii_lower(regexp_extract(whole_text("lang"), r"^\s*([^-_\s]*)", 1))
    return when(~primary.isin(_UNKNOWN_LANGUAGE_CODES), primary)


def _profiles_to_column(profiles: Sequence[LanguageProfile]) -> Column:
    schema = "lang: STRING, words: ARRAY<STRING>, word_shares: ARRAY<DOUBLE>, class_shares: ARRAY<DOUBLE>"
    return from_json(
        lit(json.dumps(list(map(asdict, profiles)))), f"ARRAY<STRUCT<{schema}>>"
    )


def _words(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _count_common_words(
    words: Column, common_words: Mapping[str, Sequence[str]]
) -> Column:
    """Return a struct of the total word count and a map of counts for words that are common in any language."""
    vocabulary = sorted(
        {word for word_list in common_words.values() for word in word_list}
    )

    def build_count_map(matches: Column) -> Column:
        def build_entry(word: Column) -> Column:
            return struct(word, size(matches) - size(array_remove(matches, word)))

        return map_from_entries(transform(array_distinct(matches), build_entry))

    def summarize(all_words: Column) -> Column:
        return make_struct(
            size=size(all_words),
            counts=let(
                F.filter(all_words, lambda word: word.isin(vocabulary)), build_count_map
            ),
        )

    return let(words, summarize)


def _word_histogram(word_counts: Column, vocabulary: Column) -> Column:
    """Return the count of each vocabulary word, followed by the out-of-vocabulary count."""

    def build_histogram(stats: Column) -> Column:
        counts = transform(
            vocabulary,
            lambda word: coalesce(try_element_at(stats["counts"], word), lit(0)),
        )
        return let(
            counts, lambda values: array_append(values, stats["size"] - total(values))
        )

    return let(word_counts, build_histogram)


def _char_class_histogram(text: Column) -> Column:
    """Count characters per class, with a final bin for unmatched characters.

    Lowercase ASCII letters and spaces are stripped first because they form long runs.
    """

    def build_histogram(remaining: Column) -> Column:
        num_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
        ascii_counts = let(
            num_spaces,
            lambda count: array(
                octet_length(text) - octet_length(remaining) - count, count
            ),
        )
        other_counts = _count_classes_sequentially(
            remaining, list(CHARACTER_CLASSES.values())
        )
        return zip_with(
            other_counts,
            ascii_counts,
            lambda count, ascii_count: count + coalesce(ascii_count, lit(0)),
        )

    return let(regexp_replace(text, "[a-z ]+", ""), build_histogram)


def _count_classes_sequentially(text: Column, classes: Sequence[str]) -> Column:
    """Count each character class in order, removing its matches before counting the next."""
    if not classes:
        return array(length(text))
    return let(
        regexp_replace(text, f"[{classes[0]}]+", ""),
        lambda remaining: array_prepend(
            _count_classes_sequentially(remaining, classes[1:]),
            length(text) - length(remaining),
        ),
    )


def _normalize_counts(counts: Column) -> Column:
    """Scale counts to sum to 1, dropping the nulls that pad a short histogram."""
    return let(
        array_compact(counts).cast("ARRAY<DOUBLE>"),
        lambda values: let(
            total(values, 0.0),
            lambda total_count: transform(
                values, lambda count: try_divide(count, total_count)
            ),
        ),
    )


def _count_repeated_ngram_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by any n-gram of `ngram_size` words that occurs more than once."""

    def count_repeated_words(ngrams: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(
                ngrams, lambda ngram, start: make_struct(window=ngram, start=start)
            )
        )
        starts = sort_array(array_compact(let(sorted_ngrams, find_duplicate_starts)))
        return let(starts, count_covered_words)

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(ngram_size)),
            )
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def get_start_if_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return when(
                (entry["window"] == prev_ngram) | (entry["window"] == next_ngram),
                entry["start"],
            )

        return transform(sorted_ngrams, get_start_if_duplicate)

    starts = sequence(lit(0), size(words) - ngram_size)
    ngrams = transform(
        starts,
        lambda start: concat_ws(
            " ", *(words[start + offset] for offset in range(ngram_size))
        ),
    )
    # Fast path: most texts have no repeated n-grams. Hashing every other word detects that without building or sorting them.
    fingerprints = transform(
        starts,
        lambda start: xxhash64(
            *(words[start + offset] for offset in range(0, ngram_size, 2))
        ),
    )
    all_distinct = size(array_distinct(fingerprints)) > size(words) - ngram_size
    return (
        when(size(words) <= ngram_size, 0)
        .when(all_distinct, 0)
        .otherwise(count_repeated_words(ngrams))
    )
