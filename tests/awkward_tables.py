"""Small input tables in which nearly every row is an edge case and nearly every key is duplicated.

All data is synthetic, including the malformed payloads and markup.
"""

import json
import math
import random
from datetime import datetime, timedelta
from itertools import cycle

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"

TITLES = [
    *["Untitled"] * 10,
    *(
        None,
        "",
        "  ",
        "?!",
        " Untitled\x1f",
        f"{NBSP}Salt{WIDE_SPACE}",
        f"Salt{ZERO_WIDTH}",
        "Salt",
        "salt",
        "SALT.",
    ),
    *(
        "Malt",
        "Slat",
        "Salts",
        "Sat",
        "a",
        "b",
        "Élan",
        "E\N{COMBINING ACUTE ACCENT}lan",
        "Elan",
        "𠮷野家",
        "野家",
    ),
    *(
        "The Tide of Years",
        "The Tide of Years (Sea Cycle #2)",
        'Two\nLines "quoted"',
        "Long " * 400,
    ),
]
AUTHORS = [
    None,
    "",
    " ",
    "Anonymous",
    "Anonymous",
    "Ann",
    "Ann, Bo",
    "Bo, Bo, , Cy",
    "Cy, Dee",
    " Ann",
    "Émile",
    "-",
]
WORK_IDS = [
    None,
    None,
    "",
    " ",
    "/w/1",
    "/w/1",
    "/w/1 ",
    "/w/2",
    "/w/3",
    "/w/4",
    "/w/5",
    "Salt",
]
SUBJECTS = [
    None,
    "",
    " ",
    "fiction",
    "Fiction",
    f"fiction{NBSP}",
    "fiction\x1f",
    "sea",
    "ÉTÉ",
    "été",
    "war",
    "maps",
]
YEARS = [None, 0, -3, -10, 5, 1987, 1990, 2026, 2027, 2**31 - 1, -(2**31)]
PRICES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -4.0,
    0.05,
    8.0,
    10.0,
    10.0,
    10.0,
    12.5,
    19.99,
    1999.0,
]
RATINGS = [None, -1, 0, 1, 3, 3, 5, 5, 9]
CATEGORIES = [
    None,
    "",
    " ",
    "unknown",
    "Unknown",
    "crime novels",
    "crime novels",
    " Crime Novels",
    "Poesía",
    "(all)",
]
AVAILABILITIES = [
    *(
        None,
        "",
        " ",
        "unknown",
        "In stock",
        "In stock",
        " In stock",
        "IN STOCK (3 available)",
    ),
    *(
        "In stock (1234567890 available)",
        "In stock\n",
        "Out of stock",
        "Out of stock",
        "out of stock soon",
        "Pre-order",
    ),
    *("In stock (7 available)", "In stoc\N{KELVIN SIGN}"),
]

JSON_VALUES = [
    *(
        "null",
        "true",
        "false",
        "0",
        "-0",
        "0.0",
        "0e5",
        "4",
        "4.9",
        "-4.9",
        "1e2",
        "1.0",
        "1e400",
        "2147483647.5",
    ),
    *(
        "2147483648",
        "-2147483648",
        "12345678901234567890123",
        '""',
        '" "',
        '"0"',
        '"4"',
        '" +4\\u001f"',
        '"4.5"',
    ),
    *(
        '".5"',
        '"5."',
        '"1e2"',
        '"1e400"',
        '"1d"',
        '"0x10"',
        '"1_0"',
        '"nan"',
        '"Infinity"',
        '"true"',
        '"false"',
        '"[]"',
    ),
    *(
        '"\\u0664"',
        '"99999999999"',
        '"000000000000007"',
        "[]",
        "{}",
        "[0]",
        '[null, 1.0, "a", {"z": 1, "b": [true]}]',
    ),
    '{"z": 1, "b": 2.5}',
]
MALFORMED_PAYLOADS = [
    *(
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b'"{}"',
        b"[{}]",
        b"{bad",
        b'{"title": "cut',
        b"{'title': 'x'}",
        b'{"a": NaN}',
    ),
    *(
        b'{"title": "\xff"}',
        b'{"title": "\xed\xa0\x80"}',
        b'{"a": 1, "a": 2}',
        b'{"a": {"b": 1, "b": 1}}',
        b"{} x",
    ),
    *(
        b"{}{}",
        b"{}]",
        b"{},0",
        b"{},0]",
        b'{"a": 1,}',
        b'{"a": 01}',
        b"\xef\xbb\xbf{}",
        b'{"title": "a\tb"}',
    ),
    *(b" {}\n", b'{"Title": 7, "a.b": 1, "": null}', b'{"absent": [1]}'),
    *(
        b'"{\\"title\\": \\"Wrapped\\", \\"price\\": NaN}"',
        b'[{"title": "Salt", "ol_id": 1.0}]',
        b"[[{}]]",
        b'"[{}]"',
    ),
    *(
        b'{"title": "Caf\xe9 \xc3\xa9", "author": "A"}',
        b'{"title": "x", "title": "Wrapped", "year": 1e400}',
    ),
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '{"docs": [',
    '{"docs": null}',
    '{"docs": {}}',
    "[]",
    "{}",
    '{"docs": []} x',
]
EDGE_CASE_BODIES = [
    '{"q": 1, "q": 2, "docs": [{"title": "A", "key": 1, "key": "/w/9", "subject": [1, "sea"]}, 3, null, {"title": 4}]}',
    '{"docs": [{"title": "Overruled"}], "docs": [{"title": "x", "title": "Last", "first_publish_year": "1999"}]}',
    '{"docs": [{"title": "Point", "first_publish_year": 1999.0}, {"title": "Power", "first_publish_year": 1e3}]}',
    *(
        '{"q": 1, "q": 2}',
        '{"q": 1, "q": 2, "docs": [{"title": "More"}]} x',
        '{"q": 1, "q": NaN, "docs": []}',
    ),
]
STATUSES = [200] * 14 + [301, 403, 404, 500, None]

LINKS = [
    '<h3><a href="{slug}/index.html" title="{title}">x</a></h3>',
    '<h3><a href="{slug}/index.html" title="{title}">x</a><a href="other" title="second"></a></h3>',
    "<H3><span><A data-title='no' TITLE='{title}'\nHREF='./x/../{slug}/index.html'>x</A></span></H3>",
    '<h3><a href=/catalogue/{slug}/index.html title="a > b &amp; c">x</h3>',
    '<h3><a href="" title="{title}"></a></h3>',
    "<h3><a title>x</a></h3>",
    "<h3>no link</h3>",
]
PRICE_TAGS = [
    "£12.50",
    "Â£7.10",
    "&pound;3",
    "12,99 £",
    "1.2.3",
    "ask",
    "<b>£9</b><sup>.5</sup>",
    "4<!-- 9 -->",
    "9" * 400,
]
STOCK_TAGS = [
    '<p class="instock availability">\n<i class="tick"></i> In stock&nbsp;</p>',
    '<p class="availability">In <b>stock</b><br> today</p>',
    '<div><p class="availability">Out of stock</div> not this',
    '<p class="availability"><script>"</p>"</script> 1 < 2 </p>',
    '<p class="Availability">wrong case</p>',
]
RATING_TAGS = [
    '<p class="star-rating Three"/>',
    '<p class="Two star-rating Five"></p>',
    '<p class="star-rating one"></p>',
    "",
]
NON_PRODUCT_MARKUP = [
    '<!-- <article class="product_pod"></article> -->',
    "<script>var x = '<article class=\"product_pod\">';</script>",
    '<article class="product_pod_ad"></article><div class="product_pod"></div></span>',
]
BREADCRUMBS = [
    '<ul class="breadcrumb"><li><a>Home</a></li><li><a>Books</a></li><li><a> Poetry&nbsp;</a></li></ul>',
    "<UL class='x breadcrumb'><li><a>Home</a><li><a>Books</a><li><a><b>Sea</b> &amp; Sky</a><li><a>More</a></UL>",
    '<ul class="breadcrumb"><li><a>Home</a></li><li><a>Books</a></li><li><a> </a></li></ul>',
    '<ul class="breadcrumb"><li><a>Home</a></li><li><a>Books</a></li></ul><li><a>outside</a></li>',
    '<ul class="breadcrumb"><li><a>Home</a></li><li><a>Books</a></li><li><a>Cut off',
    '<ul class="breadcrumbs"><li><a>1</a></li><li><a>2</a></li><li><a>3</a></li></ul>',
    None,
]
PRODUCT_DETAILS = [
    "",
    '<h1> Full <i>title</i></h1><h1>No</h1><p class="price_color">£12.50</p><p class="availability">In stock (3)</p>',
    '<h1></h1><p class="price_color">£8</p><p class="price_color">£1</p><p class="availability"> </p>',
    '<h1>Unpriced</h1><p class="price_color">ask</p>',
]
SITE_PAGES = [
    (
        "https://a.example/x/y?q=1#top",
        '<nav><li><a href="../é">one</a><li><a>two</a><li><a href="?p=2&amp;q">3</a></nav>',
    ),
    (
        "https://a.example",
        '<NAV><ul><li><a href="b"> a <b>b</b>&nbsp;c<style>a{}</style></ul></nav><li><a>no</a>',
    ),
    ("/not/absolute", '<nav><li><a href="https://b.example/">x</a><a href="cut'),
    (None, "<nav><nav><li><li><a href=x>nested"),
    ("https://a.example/", None),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def sample_ids(count: int) -> list[int]:
        return rng.sample([*range(-20, 3 * count), 2**40, 2**53 + 1], count)

    def make_timestamp() -> datetime:
        day = choice(
            [datetime(2026, 6, day) for day in (1, 2, 3, 14, 15, 16, 22)]
            + [datetime(2026, 10, 4, 1, 30)]
        )
        return day + timedelta(
            seconds=choice(
                [0, 0, 15, 30, 45.000001, 899, 900, 2400, 3600, 3600.000001, 7200]
            )
        )

    def make_api_record() -> dict:
        subjects = choice(
            [
                None,
                [],
                *[rng.choices(SUBJECTS, k=rng.randint(1, 6))] * 5,
                make_long_subject_list(),
            ]
        )
        fields = {
            "title": TITLES,
            "author": AUTHORS,
            "year": YEARS,
            "subjects": [subjects],
            "ol_id": WORK_IDS,
        }
        return {name: choice(values) for name, values in fields.items()}

    def make_long_subject_list() -> list[str]:
        return [
            f"topic {number}" for number in rng.sample(range(22), rng.randint(7, 20))
        ] + [f"rare {rng.random()}"]

    def make_scraped_record() -> dict:
        fields = dict(
            title=TITLES,
            price=PRICES,
            availability=AVAILABILITIES,
            rating=RATINGS,
            category=CATEGORIES,
        )
        fixed_values = {
            "price": 10.0,
            "availability": "Out of stock",
            "rating": 3,
            "category": "Poesía",
        }
        return {name: choice(values) for name, values in fields.items()} | choice(
            [{}, {}, fixed_values]
        )

    def make_message(partition: int, offset: int, topic: str) -> dict:
        record = (
            make_api_record()
            if topic == "books_api"
            else make_scraped_record() | {"price": choice([5.0, 12.5, 99.0])}
        )
        values = {
            name: json.dumps(value, ensure_ascii=choice([True, False]))
            for name, value in record.items()
        }
        values[choice([*values, *list(values)[1:4], "extra"])] = choice(JSON_VALUES)
        values.pop(choice([*values, *[None] * 10]), None)
        payload = (
            "{"
            + ", ".join(f'"{name}": {value}' for name, value in values.items())
            + "}"
        ).encode()
        if offset < len(MALFORMED_PAYLOADS) and partition == 0:
            payload = MALFORMED_PAYLOADS[offset]
        return dict(
            topic=topic,
            msg_partition=partition,
            msg_offset=offset + 7,
            published_at=make_timestamp(),
            payload=payload,
        )

    def make_search_body() -> str | None:
        def make_search_hit():
            record = make_api_record()
            doc = {
                "title": choice([record["title"]] * 6 + [7, ["x"]]),
                "author_name": choice(
                    [None, [], ["Ann"], ["Ann", 1, None, "Bo"], [""], [2], "Ann"]
                ),
                "first_publish_year": choice(
                    [*YEARS, "1999", "-5", "n/a", 1999.5, True, 2**31, [1]]
                ),
                "subject": choice(
                    [record["subjects"], "fiction", [1, *make_long_subject_list()]]
                ),
                "key": choice([*WORK_IDS, 5]),
                "editions": {"docs": [{"title": "Nested"}]},
            }
            return choice(
                [{name: value for name, value in doc.items() if rng.random() < 0.9}]
                * 12
                + [None, "x", [doc]]
            )

        return json.dumps(
            {"docs": [make_search_hit() for _ in range(choice([0, 3, 8, 55]))]}
        )

    def make_listing_body() -> str | None:
        def make_product_html() -> str:
            link = choice(LINKS[:3] + LINKS).format(
                slug=f"b{rng.randrange(8)}",
                title=choice(["Untitled", " Salt ", "Salt", "Élan"]),
            )
            price = choice(
                [f"<p class=price_color>{choice(PRICE_TAGS)}</p>"] * 5 + [""]
            )
            return f'<li><article class="x product_pod">{choice(RATING_TAGS)}{link}{price}{choice(STOCK_TAGS)}</li>'

        body = choice(NON_PRODUCT_MARKUP) + "".join(
            make_product_html() for _ in range(choice([0, *[2, 3, 4] * 5]))
        )
        return choice([body] * 20 + [None, body + '<article class="product_pod"'])

    def make_fetch_row(crawl_id: int, url: str, body: str | None, **overrides) -> dict:
        fetched_at = datetime(2026, 6, 1, 23, 30) + timedelta(
            seconds=choice([0, 1, 1800, 3600, 3600.000001, 5400, 9000])
        )
        return (
            dict(
                crawl_id=crawl_id,
                url=url,
                fetched_at=fetched_at,
                status=choice(STATUSES),
                body=body,
            )
            | overrides
        )

    def assign_ids(id_column: str, rows: list[dict]) -> list[dict]:
        return [
            {id_column: row_id, **row}
            for row_id, row in zip(sample_ids(len(rows)), rows)
        ]

    crawls = [
        dict(
            crawl_id=row_id,
            base_url=f"https://{choice('ab')}.example/",
            started_at=make_timestamp(),
            max_pages=max_pages,
        )
        for row_id, max_pages in zip(
            sample_ids(16), [None] * 10 + [0, -1, 1, 2, 3, 2**31 - 1]
        )
    ]
    listings, details = [], []
    for crawl in [*crawls[1:], {"crawl_id": 999, "base_url": "https://stray.example/"}]:
        crawl_id, base_url, last_page = (
            crawl["crawl_id"],
            crawl["base_url"],
            rng.randint(1, 3),
        )
        for page in (*range(last_page + 1), choice([1, 2, 6, 2**31 - 1])):
            listings.append(
                make_fetch_row(
                    crawl_id,
                    f"{base_url}catalogue/page-{page}.html",
                    make_listing_body(),
                    page_num=page,
                )
            )
        listings += choice(
            [
                [],
                *[
                    [
                        make_fetch_row(
                            crawl_id, base_url, None, page_num=last_page + 1, status=404
                        )
                    ]
                ]
                * 4,
            ]
        )
        details += [
            make_fetch_row(
                crawl_id,
                f"{base_url}catalogue/b{rng.randrange(8)}/index.html",
                choice(BREADCRUMBS),
            )
            for _ in range(14)
        ]
    for detail, product_html in zip(details, cycle(PRODUCT_DETAILS)):
        detail["body"] = detail["body"] and product_html + detail["body"]

    messages = [
        make_message(partition, offset, topic)
        for topic, offset_count in (
            ("books_api", 170),
            ("books_scraping", 170),
            ("BOOKS_API", 5),
        )
        for partition in (0, 1, 5)
        for offset in range(offset_count)
        if partition == 0 or rng.random() < 0.8
    ]
    messages += rng.choices(messages, k=60)
    rng.shuffle(messages)

    patterns = [None, "", "salt", "^É", "\\w+ \\w+", "(open", "*x", " ", "^-$", "ann"]
    searches = [
        dict(
            title_pattern=choice(patterns),
            author_pattern=choice([None, "", *patterns]),
            category=choice([*CATEGORIES, "(todas)"]),
        )
        for _ in range(30)
    ]
    responses = [
        dict(
            fetched_at=make_timestamp(),
            subject=choice(["fiction", "Fiction", "sea", "war"]),
            status=choice(STATUSES),
            body=body,
        )
        for body in [*MALFORMED_BODIES, *(make_search_body() for _ in range(14))]
    ]
    edge_case_responses = [
        (-100 - n, datetime(2026, 6, 20), "sea", 200, body)
        for n, body in enumerate(EDGE_CASE_BODIES)
    ]
    return {
        "search_responses": assign_ids("response_id", responses) + edge_case_responses,
        "crawls": crawls,
        "listing_pages": assign_ids("fetch_id", listings),
        "detail_pages": assign_ids("fetch_id", details),
        "api_feed": assign_ids(
            "seq",
            [{"seen_at": make_timestamp(), **make_api_record()} for _ in range(200)],
        ),
        "scraped_feed": assign_ids(
            "seq",
            [
                {"seen_at": make_timestamp(), **make_scraped_record()}
                for _ in range(400)
            ],
        ),
        "topic_messages": messages,
        "stored_api": assign_ids(
            "doc_id",
            [make_api_record() | {"title": choice(TITLES[::2])} for _ in range(120)],
        ),
        "stored_scraped": assign_ids(
            "doc_id", [make_scraped_record() for _ in range(90)]
        ),
        "saved_searches": assign_ids("search_id", searches),
        "pages": assign_ids(
            "page_id", [{"url": url, "html": html} for url, html in SITE_PAGES * 2]
        ),
    }
