"""URL filtering that scales to millions of allow and block rules.

A token is a maximal run of ASCII letters and digits, lowercased. Each rule is indexed by one token that every matching
URL must contain, choosing the least frequent across the URLs. A URL's tokens look up its candidate rules, and only
their regexes are evaluated. The rules are a table and the lookup is a join, so neither side has to fit in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from shelfspark.llm.columns import ascii_lower, flatten_struct
from shelfspark.operators.frames import skew_join, materialize

SITE_RULE_SCHEMA = "verdict STRING, site STRING"
PATTERN_RULE_SCHEMA = "verdict STRING, pattern STRING"

# Gambling, pharma spam and adult sites, followed by non-content pages: logins, carts, session links and downloads.
JUNK_PATTERNS = (
    *("^casino^", "^bets^", "^poker^", "^pills^", "^viagra^", "^porn^", "^xxx^"),
    *(
        "/wp-login.php^",
        "/cart/*^add=",
        "^phpsessid=",
        "^jsessionid=",
        ".exe|",
        ".zip|",
    ),
)

_TOKEN_PATTERN = "[a-z0-9]+"
_MATCH_ALL_TOKEN = ""
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile (`verdict`, `site`) rules, where `site` is a host with an optional path, such as "example.org/blog/".

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. Rules with nulls are ignored.
    """
    host = ascii_lower(substring_index("site", "/", 1))
    path = regexp_replace("site", r"\A[^/]*", "")
    regex = concat(
        lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        lit(r"(?=/|\z)"),
        _escape_regex(path),
    )
    wildcard_pattern = concat(ascii_lower("site"), lit("*"))
    return _compile_rules(
        rules, col("site"), is_site=True, regex=regex, outline=wildcard_pattern
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile (`verdict`, `pattern`) rules, where `pattern` may match anywhere in the URL, ignoring ASCII case.

    `*` matches any text, and `^` matches either end of the URL or any character other than an ASCII letter or digit.
    A leading or trailing `|` anchors the pattern to that end of the URL. Rules with nulls are ignored.
    """
    pattern = ascii_lower("pattern")

    def char_to_regex(character: Column, index: Column) -> Column:
        return (
            when(character == "*", "(?s:.*)")
            .when(character == "^", r"(?:[^a-z0-9]|\A|\z)")
            .when((character == "|") & (index == 0), r"\A")
            .when((character == "|") & (index == length(pattern) - 1), r"\z")
            .otherwise(_escape_regex(character))
        )

    regex = array_join(transform(split(pattern, ""), char_to_regex), "")
    wildcard_pattern = concat(lit("*"), pattern, lit("*"))
    return _compile_rules(
        rules, col("pattern"), is_site=False, regex=regex, outline=wildcard_pattern
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add each `url`'s `host`, `path` and `verdict`, plus the site `rule` or `pattern` that determined the verdict.

    `rules` is a union of compiled rules. Precedence is site rules over patterns, then the longest rule, then "block"
    over "allow", then the last in alphabetical order. Unmatched URLs get the `default` verdict. The host runs from the
    first "://" to the next "/", "?" or "#", and the path from there to "?" or "#". Both are empty if the URL is null or
    has no "://". Duplicate rows get the same verdict.
    """
    url = coalesce("url", lit(""))
    host = ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    tokens = array_distinct(
        regexp_extract_all(ascii_lower(url), lit(_TOKEN_PATTERN), 0)
    )
    postings = pages.select(
        url.alias("url"), explode(array_append(tokens, _MATCH_ALL_TOKEN)).alias("token")
    )

    match_target = when(col("is_site"), concat(host, path)).otherwise(ascii_lower(url))
    matches = postings.join(index_rules(rules, postings), "token").filter(
        regexp_like(match_target, "regex")
    )
    precedence = struct(
        "is_site", length("name"), col("verdict") == "block", "name", "verdict"
    )
    best_matches = matches.groupBy("url").agg(F.max(precedence).alias("won"))
    return flatten_struct(
        skew_join(
            pages.select(url.alias("url"), struct("*").alias("page")),
            best_matches,
            "url",
        ),
        "page",
        host=host,
        path=path,
        rule=when(col("won.is_site"), col("won.name")),
        verdict=coalesce("won.verdict", lit(default)),
        pattern=when(~col("won.is_site"), col("won.name")),
    )


def index_rules(rules: DataFrame, postings: DataFrame) -> DataFrame:
    """Index each compiled rule by its `token` with the fewest postings, preferring the longest on a tie."""
    candidates = materialize(
        rules.withColumn("token", explode("tokens")).drop("tokens")
    )
    matched_postings = postings.select("token").join(
        candidates.select("token").distinct(), "token", "left_semi"
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    with_counts = skew_join(
        candidates, matched_postings.groupBy("token").count(), "token"
    )
    per_rule = with_counts.groupBy("name", "verdict", "is_site", "regex")
    return materialize(per_rule.agg(F.min(sort_key)["token"].alias("token")))


def _compile_rules(
    rules: DataFrame, name: Column, is_site: bool, regex: Column, outline: Column
) -> DataFrame:
    """Build the compiled rule table, extracting candidate index tokens from `outline`.

    `outline` is the rule's literal text, with `*` wherever a URL may contain more text. Runs adjacent to `*` are
    skipped because they may be partial tokens. Rules with no complete token get the match-all token added to every URL.
    """
    tokens = regexp_extract_all(
        outline, lit(f"(?<![a-z0-9*]){_TOKEN_PATTERN}+(?!\\*)"), 0
    )
    return rules.select(
        name.alias("name"),
        "verdict",
        lit(is_site).alias("is_site"),
        regex.alias("regex"),
        when(size(tokens) > 0, tokens)
        .otherwise(lit([_MATCH_ALL_TOKEN]))
        .alias("tokens"),
    ).dropna(subset=["name", "verdict"])


def _escape_regex(text: Column) -> Column:
    """Escape text so that it matches literally in a regex."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
