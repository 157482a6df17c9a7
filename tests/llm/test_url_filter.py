import re
import string
from random import Random

from pyspark.sql.functions import explode, lit

from shelfspark.llm import jobs, url_filter
from tests.llm.corpus import assert_rows_equal_unordered, with_conflicting_columns
from tests.support import create_df, read_rows

COLUMNS = ["page_id", "host", "path", "rule", "verdict", "pattern"]
SITE_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "http://planet/",
        "http://a.net:80/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/X?y#z",
        "http://example.net/EN/",
        "http://example.net?/en/",
        "http://É.net/\n",
    ),
    *(
        "http://a.com/x.net/",
        "http://a.com/?to=http://b.net/",
        "http://casino.org/fr/",
        "http://casino.org/de/",
    ),
    *(
        "http://occasinos.com/",
        "http://a.com/" + "x/" * 20_000 + "a.ZIP",
        "http://a.net/",
        "http://a.net/",
    ),
]


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def matches_pattern(pattern: str, url: str) -> bool:
    parts = [
        {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\Z)"}.get(c, re.escape(c))
        for c in ascii_lower(pattern)
    ]
    if pattern.endswith("|"):
        parts[-1] = r"\Z"
    if pattern.startswith("|"):
        parts[0] = r"\A"
    return bool(re.search("".join(parts), ascii_lower(url), re.S))


def brute_force_verdict(page_id, url, site_rules, pattern_rules) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = ascii_lower(host_and_path.split("/")[0])
    path = host_and_path[len(host_and_path.split("/")[0]) :]

    def matches_site(site: str) -> bool:
        domain, slash, path_prefix = site.partition("/")
        return f".{host}".endswith(f".{ascii_lower(domain)}") and path.startswith(
            slash + path_prefix
        )

    def get_highest_priority_rule(rules):
        return max(
            rules,
            key=lambda rule: (len(rule[1]), rule[0] == "block", rule[1]),
            default=None,
        )

    if site_rule := get_highest_priority_rule(
        rule for rule in site_rules if matches_site(rule[1])
    ):
        return page_id, host, path, site_rule[1], site_rule[0], None
    return (
        page_id,
        host,
        path,
        None,
        *(
            get_highest_priority_rule(
                r for r in pattern_rules if matches_pattern(r[1], url or "")
            )
            or ("allow", None)
        ),
    )


def compile_rules(spark, site_rules, pattern_rules):
    return url_filter.compile_site_rules(
        create_df(spark, url_filter.SITE_RULE_SCHEMA, site_rules)
    ).union(
        url_filter.compile_pattern_rules(
            create_df(spark, url_filter.PATTERN_RULE_SCHEMA, pattern_rules)
        )
    )


def assert_matches_brute_force(spark, pages, site_rules, pattern_rules, ignored=()):
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id BIGINT, url STRING", pages)
    )
    result = url_filter.apply_url_rules(
        pages_df,
        compile_rules(spark, [*site_rules, *ignored], [*pattern_rules, *ignored]),
    )
    expected = [
        (*brute_force_verdict(*page, site_rules, pattern_rules), "extra")
        for page in pages
    ]
    assert_rows_equal_unordered(result.select(*COLUMNS, "token").collect(), expected)


def test_edge_case_urls(spark):
    pages = [
        *enumerate(EDGE_CASE_URLS),
        (None, "http://a.net/"),
        (5, EDGE_CASE_URLS[5]),
    ]
    pattern_rules = [("block", pattern) for pattern in url_filter.JUNK_PATTERNS]
    assert_matches_brute_force(
        spark,
        pages,
        SITE_RULES * 2,
        pattern_rules,
        ignored=[(None, "com/"), ("block", None)],
    )


def test_indexed_lookup_matches_brute_force_on_random_rules(spark):
    rng = Random(0)

    def generate_text(parts: str, min_parts: int, max_parts: int) -> str:
        return "".join(rng.choices(parts.split(), k=rng.randint(min_parts, max_parts)))

    def generate_rules(make_rule_text) -> list:
        return [(rng.choice(["allow", "block"]), make_rule_text()) for _ in range(150)]

    pages = [
        (
            i,
            f"x://{generate_text('a b ab . . -', 1, 5)}{generate_text('/ / a B b ? = . [', 0, 7)}",
        )
        for i in range(2000)
    ]
    site_rules = generate_rules(
        lambda: f"{generate_text('a b A .', 2, 4)}/{generate_text('a B / [', 0, 3)}"
    )
    assert_matches_brute_force(
        spark,
        pages,
        site_rules,
        generate_rules(lambda: generate_text("a b ab A / . = * ^ ^ | [ ?", 3, 6)),
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules = compile_rules(
        spark,
        [("block", "shop.example.com/ad")],
        [("block", "/ads/*/ban"), ("block", "tracker")],
    )
    postings = spark.range(1).select(
        explode(lit("com com com example example shop".split())).alias("token")
    )
    token_by_rule = dict(
        url_filter.index_rules(rules, postings).select("name", "token").collect()
    )
    assert token_by_rule == {
        "shop.example.com/ad": "shop",
        "/ads/*/ban": "ads",
        "tracker": "",
    }


def test_handles_empty_pages_or_rules(spark):
    assert_matches_brute_force(spark, [], SITE_RULES, [])
    assert_matches_brute_force(spark, [(1, "http://a.net/")], [], [])


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    pattern_rules = [("block", pattern) for pattern in url_filter.JUNK_PATTERNS]
    pages = read_rows(sample_dir, "pages")
    expected = [
        brute_force_verdict(page["page_id"], page["url"], SITE_RULES, pattern_rules)
        for page in pages
    ]
    result = jobs.filter_urls(spark, sample_dir)
    assert result.columns == COLUMNS and any(row[-1] for row in expected)
    assert_rows_equal_unordered(result.collect(), expected)
