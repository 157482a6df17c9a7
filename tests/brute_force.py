"""Reference implementations that compute each job's expected output row by row in plain Python.

This shares no code with the library: it builds a full tree with the standard HTML parser, traverses crawls page by
page, applies records sequentially and compares all pairs.
"""

import json
import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import cache
from html.parser import HTMLParser
from itertools import zip_longest
from statistics import fmean, geometric_mean
from urllib.parse import urljoin, urlsplit

from tests.support import read_rows

API_FIELDS = ("title", "author", "year", "subjects", "ol_id")
SHOP_FIELDS = ("title", "price", "availability", "rating", "category")
FIELDS = {"books_api": API_FIELDS, "books_scraping": SHOP_FIELDS}
NULL_FIELDS = dict.fromkeys(API_FIELDS + SHOP_FIELDS)
WHITESPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and not "\x1c" <= char <= "\x1f"
)


def select_fields(row, *names):
    return {name: row[name] for name in names}


def group_rows(rows, *key_cols):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_cols)].append(row)
    return groups


def get_latest_fetches(rows, *key_cols):
    return {
        key: max(group, key=lambda row: row["fetch_id"])
        for key, group in group_rows(rows, *key_cols).items()
    }


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children = []

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    def matches(self, selectors):
        tag, *classes = selectors[-1].split(".")
        if tag not in ("", self.tag) or not set(classes) <= set(
            self.attributes.get("class", "").split()
        ):
            return False
        ancestor = self.parent
        while len(selectors) > 1 and ancestor and not ancestor.matches(selectors[:-1]):
            ancestor = ancestor.parent
        return ancestor is not None

    def find(self, css):
        return [
            node
            for node in self.walk()
            if isinstance(node, Node) and node.matches(css.split())
        ]

    def text(self):
        return "".join(
            "".join(node).strip(WHITESPACE)
            for node in self.walk()
            if isinstance(node, list)
        )


class TreeBuilder(HTMLParser):
    def __init__(self, body):
        super().__init__()
        self.root = self.open = Node(None, {}, None)
        self.pieces = None
        # Drop any truncated trailing tag, then append an empty HTML comment to flush buffered text.
        self.feed(re.sub(r"<[a-zA-Z/][^<>]*$", "", body or "") + "<!---->")

    def handle_starttag(self, tag, attrs):
        node, self.pieces = (
            Node(tag, {name: value or "" for name, value in attrs}, self.open),
            None,
        )
        self.open.children.append(node)
        if tag not in ("br", "img", "meta", "hr", "input", "link"):
            self.open = node

    def handle_endtag(self, tag):
        node, self.pieces = self.open, None
        while node and node.tag != tag:
            node = node.parent
        self.open = node.parent if node else self.open

    def handle_comment(self, data):
        self.pieces = None

    handle_decl = handle_comment

    def handle_data(self, data):
        if self.open.tag not in ("script", "style"):
            if self.pieces is None:
                self.pieces = []
                self.open.children.append(self.pieces)
            self.pieces.append(data)


def succeeded(fetch):
    return fetch["status"] is not None and fetch["status"] < 400


def parse_products(fetch):
    rows = []
    articles = (
        TreeBuilder(fetch["body"]).root.find("article.product_pod")
        if succeeded(fetch)
        else []
    )
    for position, article in enumerate(articles, 1):
        row = dict(
            item_pos=position,
            title=None,
            detail_url=fetch["url"],
            price=0.0,
            availability="unknown",
            rating=0,
        )
        for link in article.find("h3 a")[:1]:
            row.update(
                title=link.attributes.get("title"),
                detail_url=urljoin(fetch["url"], link.attributes.get("href")),
            )
        for price_node in article.find("p.price_color")[:1]:
            digits = re.sub("[^0-9.]", "", price_node.text())
            if re.fullmatch(r"\d+\.?\d*|\.\d+", digits) and math.isfinite(
                float(digits)
            ):
                row["price"] = float(digits)
        for availability_node in article.find("p.availability")[:1]:
            row["availability"] = availability_node.text()
        for stars in article.find("p.star-rating")[:1]:
            scale = ["One", "Two", "Three", "Four", "Five"]
            row["rating"] = next(
                (
                    scale.index(w) + 1
                    for w in stars.attributes["class"].split()
                    if w in scale
                ),
                0,
            )
        rows.append(select_fields(fetch, "crawl_id", "page_num") | row)
    return rows


def parse_category(fetch):
    links = (
        TreeBuilder(fetch["body"]).root.find("ul.breadcrumb li a")
        if fetch and succeeded(fetch)
        else []
    )
    return next((link.text() for link in links[2:]), "unknown")


def parse_strict_json(text):
    def reject(value):
        raise ValueError(value)

    return json.loads(
        text,
        parse_constant=reject,
        object_pairs_hook=lambda p: dict(p) if len(dict(p)) == len(p) else reject(p),
    )


def coerce_int(value):
    """Cast a JSON number, boolean or string to a 32-bit integer, or return None if it is invalid or out of range."""
    if isinstance(value, str):
        value = (
            int(value.strip()) if re.fullmatch("[+-]?[0-9]+", value.strip()) else None
        )
    return (
        int(value)
        if isinstance(value, (int, float)) and -(2**31) - 1 < value < 2**31
        else None
    )


def coerce_float(value):
    if isinstance(value, str) and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value.strip(), re.ASCII
    ):
        value = float(value.strip())
    return (
        float(value)
        if isinstance(value, (int, float)) and math.isfinite(value)
        else 0.0
    )


def as_json_text(value):
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def parse_payload(payload):
    """Parse a payload as a JSON object, or return the rejection reason."""
    if not payload:
        return "no_payload"
    try:
        value = parse_strict_json(payload.decode())
    except UnicodeDecodeError:
        return "bad_encoding"
    except ValueError:
        return "bad_json"
    return value if isinstance(value, dict) else "not_object"


def parse_response_body(body):
    """Parse a search response as a JSON object, or return the rejection reason. Duplicate keys are allowed."""
    try:
        value = json.loads(body or "", parse_constant=int)
    except ValueError:
        return "bad_json"
    return value if isinstance(value, dict) else "not_object"


def parse_repaired_payload(payload):
    """Apply the recovery job's repairs and return the payload as strict JSON, or None if it cannot be parsed."""
    text, rest = "", payload or b""
    while rest:
        try:
            text, rest = text + rest.decode(), b""
        except UnicodeDecodeError as error:
            text, rest = (
                text + rest[: error.start].decode() + chr(rest[error.start]),
                rest[error.start + 1 :],
            )
    try:
        match value := json.loads(text, parse_constant=lambda _: None):
            case str():
                value = json.loads(value, parse_constant=lambda _: None)
            case [element]:
                value = element
    except ValueError:
        return None
    return re.sub(r'(?<!")Infinity', "1e400", json.dumps(value)).encode()


def decode(message):
    """Return the message's normalized fields, or the rejection reason."""
    parsed = parse_payload(message["payload"])
    if isinstance(parsed, str):
        return parsed
    fields = {}
    for name in FIELDS[message["topic"]]:
        value = parsed.get(name)
        match name:
            case (
                "title" | "author" | "availability" | "category"
            ) if value and not isinstance(value, str):
                return f"bad_{name}"
            case "title" | "author":
                fields[name] = value.strip() if value and not value.isspace() else None
            case "availability" | "category":
                text = value.strip() if value else "unknown"
                fields[name] = text.lower() if name == "category" else text
            case "year" if value and coerce_int(value) is None:
                return "bad_year"
            case "year":
                fields[name] = coerce_int(value or None)
            case "rating":
                fields[name] = coerce_int(value) or 0
            case "price":
                fields[name] = coerce_float(value)
            case "subjects":
                fields[name] = (
                    list(map(as_json_text, value)) if isinstance(value, list) else []
                )
            case "ol_id":
                fields[name] = as_json_text(value)
    return fields


def get_upsert_key(fields):
    if "ol_id" not in fields:
        return fields["title"]
    if fields["ol_id"]:
        return (fields["ol_id"],)
    return (
        None
        if None in (fields["title"], fields["author"])
        else (fields["title"], fields["author"])
    )


def upsert(stored, records, columns):
    """Upsert records in order and return documents as dicts of `fields`, `doc_id` and `hits` (the applied records)."""
    documents = [
        dict(fields=select_fields(row, *columns), doc_id=row["doc_id"], hits=[])
        for row in stored
    ]
    by_key = {
        get_upsert_key(document["fields"]): document for document in reversed(documents)
    }
    for record in records:
        key = get_upsert_key(select_fields(record, *columns))
        if key is None or key not in by_key:
            by_key[key] = dict(doc_id=None, hits=[])
            documents.append(by_key[key])
        by_key[key]["fields"] = select_fields(record, *columns)
        by_key[key]["hits"].append(record)
    return documents


def upsert_serially(stored, records):
    documents = [
        dict(origin="stored", origin_id=row["doc_id"]) | select_fields(row, *API_FIELDS)
        for row in stored
    ]
    for record in records:
        match_key = (
            select_fields(record, "ol_id")
            if record["ol_id"]
            else select_fields(record, "title", "author")
        )
        matches = (
            d
            for d in documents
            if None not in match_key.values() and match_key.items() <= d.items()
        )
        if (document := next(matches, None)) is None:
            documents.append(document := dict(origin="feed", origin_id=record["seq"]))
        document.update(select_fields(record, *API_FIELDS))
    return documents


def snapshot_rows(api_docs, scraped_docs):
    books = [document["fields"] for document in scraped_docs]
    rankable = {
        m: [b for b in books if b[m] is not None and math.isfinite(b[m])]
        for m in ("price", "rating")
    }
    prices = [book["price"] for book in rankable["price"]]
    metrics = {
        "totals": {"books_api": len(api_docs), "books_scraped": len(scraped_docs)},
        "price_stats": {
            "avg_price": f"{math.fsum(prices) / max(len(prices), 1):.2f}",
            "max_price": max(prices, default=0),
            "min_price": min(prices, default=0),
            "count": len(prices),
        },
        "ratings_distribution": {
            entry: sum(str(book["rating"]) == entry for book in books)
            for entry in "12345"
        },
        "category_counts": Counter(book["category"] or "unknown" for book in books),
    }
    null_row = dict.fromkeys(("amount", "title", "price", "rating", "category"))
    rows = [
        null_row | dict(section=s, entry=e, amount=float(a))
        for s in metrics
        for e, a in metrics[s].items()
    ]
    for section, measure in (
        ("top_10_most_expensive", "price"),
        ("top_10_best_rated", "rating"),
    ):
        for rank, book in enumerate(
            sorted(rankable[measure], key=lambda book: -book[measure])[:10], 1
        ):
            rows.append(
                null_row
                | select_fields(book, *list(null_row)[1:])
                | dict(section=section, entry=str(rank))
            )
    return rows


def normalize_subjects(row):
    return {
        subject.strip(WHITESPACE).lower()
        for subject in row["subjects"] or []
        if subject
    } - {""}


def within_one_edit(first, second):
    if len(first) > len(second):
        first, second = second, first
    mismatch_pos = next(
        (i for i, (a, b) in enumerate(zip(first, second)) if a != b), len(first)
    )
    return second[mismatch_pos + 1 :] == (
        first[mismatch_pos + 1 :] if len(first) == len(second) else first[mismatch_pos:]
    )


@cache
class ExpectedResults:
    """Expected results for the tables in a data directory, with one method per job."""

    def __init__(self, data_dir):
        self.data_dir = data_dir

    @cache
    def table(self, name):
        """Return a table's rows, sorted by its ID (the first column)."""
        return sorted(
            read_rows(self.data_dir, name), key=lambda row: next(iter(row.values()))
        )

    @cache
    def extract_search_records(self):
        rows = []
        for response in filter(succeeded, self.table("search_responses")):
            body = parse_response_body(response["body"])
            docs = body.get("docs") if isinstance(body, dict) else None
            for position, doc in enumerate(
                docs[:50] if isinstance(docs, list) else [], 1
            ):
                if (
                    not isinstance(doc, dict)
                    or not isinstance(doc.get("title"), str)
                    or doc["title"] == ""
                ):
                    continue
                authors, subjects = (
                    (
                        [item for item in doc[field] if isinstance(item, str)]
                        if isinstance(doc.get(field), list)
                        else []
                    )
                    for field in ("author_name", "subject")
                )
                year = doc.get("first_publish_year")
                key = doc.get("key")
                rows.append(
                    select_fields(response, "response_id", "subject")
                    | dict(doc_pos=position, title=doc["title"], subjects=subjects[:10])
                    | dict(
                        author=", ".join(authors) if authors else None,
                        ol_id=key if isinstance(key, str) else None,
                    )
                    | dict(year=coerce_int(year) if type(year) in (int, str) else None)
                )
        return rows

    def unusable_responses(self):
        for response in self.table("search_responses"):
            body = parse_response_body(response["body"])
            if not succeeded(response):
                reason = {None: "no_connection", 404: "not_found"}.get(
                    response["status"], "http_error"
                )
            elif body == "bad_json":
                reason = "no_body" if response["body"] is None else "bad_json"
            elif body == "not_object" or not isinstance(body.get("docs"), list):
                reason = "no_docs"
            else:
                continue
            yield select_fields(
                response, "response_id", "subject", "status", "body"
            ) | {"reason": reason}

    def search_subject_yield(self):
        works = group_rows(
            [row for row in self.extract_search_records() if row["ol_id"]], "ol_id"
        ).values()
        for (subject,), responses in group_rows(
            self.table("search_responses"), "subject"
        ).items():
            records = [
                row
                for row in self.extract_search_records()
                if row["subject"] == subject
            ]
            yield dict(
                subject=subject,
                responses=len(responses),
                records=len(records),
                without_id=sum(not row["ol_id"] for row in records),
                works=sum(
                    any(row["subject"] == subject for row in work) for work in works
                ),
                exclusive_works=sum(
                    all(row["subject"] == subject for row in work) for work in works
                ),
                first_found=sum(work[0]["subject"] == subject for work in works),
            )

    @cache
    def listings(self):
        pages = get_latest_fetches(self.table("listing_pages"), "crawl_id", "page_num")
        return {
            key: fetch | {"products": parse_products(fetch)}
            for key, fetch in sorted(pages.items())
        }

    def listing_products(self):
        return [
            product for page in self.listings().values() for product in page["products"]
        ]

    def detail_categories(self):
        for fetch in get_latest_fetches(
            self.table("detail_pages"), "crawl_id", "url"
        ).values():
            yield select_fields(fetch, "crawl_id", "url", "fetch_id") | {
                "category": parse_category(fetch)
            }

    def extract_by_selector(self):
        for page in self.table("pages"):
            for position, link in enumerate(
                TreeBuilder(page["html"]).root.find("nav li a"), 1
            ):
                href = link.attributes.get("href")
                url = (
                    urljoin(page["url"], href)
                    if urlsplit(page["url"] or "").scheme
                    else None
                )
                yield dict(
                    page_id=page["page_id"],
                    match_pos=position,
                    link_text=link.text(),
                    href=href,
                    link_url=url,
                )

    @cache
    def walks(self):
        crawl_results = []
        for crawl in self.table("crawls"):
            valid_pages, reason = [], None
            while not reason:
                page_num = len(valid_pages) + 1
                page = self.listings().get((crawl["crawl_id"], page_num))
                if 0 < (crawl["max_pages"] or 0) < page_num:
                    reason = "max_pages"
                elif page is None:
                    reason = "missing"
                elif not succeeded(page):
                    reason = {None: "no_connection", 404: "not_found"}.get(
                        page["status"], "http_error"
                    )
                elif not page["products"]:
                    reason = "empty"
                else:
                    valid_pages.append(page)
            url = crawl["base_url"] + (
                f"catalogue/page-{page_num}.html" if page_num > 1 else ""
            )
            valid_pages = [] if reason == "http_error" else valid_pages
            crawl_results.append(
                crawl
                | dict(
                    stop_page=page_num,
                    stop_reason=reason,
                    stop_url=url,
                    kept=valid_pages,
                )
            )
        return crawl_results

    def crawl_outcomes(self):
        for crawl in self.walks():
            counts = dict(
                pages_kept=len(crawl["kept"]),
                products=sum(len(page["products"]) for page in crawl["kept"]),
            )
            yield select_fields(
                crawl, "crawl_id", "stop_page", "stop_reason", "stop_url"
            ) | counts

    @cache
    def scrape_catalog(self):
        details = get_latest_fetches(self.table("detail_pages"), "crawl_id", "url")
        products = [
            product
            for crawl in self.walks()
            for page in crawl["kept"]
            for product in page["products"]
        ]
        return [
            row
            | {
                "category": parse_category(
                    details.get((row["crawl_id"], row["detail_url"]))
                )
            }
            for row in products
        ]

    def repair_from_detail_pages(self):
        details = get_latest_fetches(self.table("detail_pages"), "crawl_id", "url")
        for row in self.scrape_catalog():
            fetch = details.get((row["crawl_id"], row["detail_url"]))
            is_linked = (
                row["detail_url"]
                != self.listings()[row["crawl_id"], row["page_num"]]["url"]
            )
            page = TreeBuilder(
                fetch["body"] if fetch and succeeded(fetch) and is_linked else ""
            ).root
            matches = (
                page.find(css) for css in ("h1", "p.price_color", "p.availability")
            )
            title, price_text, availability = (
                nodes[0].text() if nodes else "" for nodes in matches
            )
            price = coerce_float(re.sub("[^0-9.]", "", price_text))
            price_check = (
                {0: "filled", price: "confirmed"}.get(row["price"], "corrected")
                if price
                else "unchecked"
            )
            repaired = row | dict(
                price=price or row["price"],
                listed_price=row["price"],
                price_check=price_check,
            )
            if title and not (row["title"] or "").strip(WHITESPACE):
                repaired["title"] = title
            if availability and (
                row["availability"] == "unknown"
                or not row["availability"].strip(WHITESPACE)
            ):
                repaired["availability"] = availability
            del repaired["detail_url"]
            yield repaired

    def refetch_list(self):
        for crawl in self.walks():
            if (reason := crawl["stop_reason"]) in (
                "missing",
                "no_connection",
                "http_error",
            ):
                yield dict(
                    crawl_id=crawl["crawl_id"],
                    kind="listing",
                    url=crawl["stop_url"],
                    reason=reason,
                    products=0,
                )
        details = get_latest_fetches(self.table("detail_pages"), "crawl_id", "url")
        for (crawl_id, url), products in group_rows(
            self.scrape_catalog(), "crawl_id", "detail_url"
        ).items():
            fetch = details.get((crawl_id, url))
            if not fetch or not (succeeded(fetch) or fetch["status"] == 404):
                reason = (
                    "missing"
                    if not fetch
                    else "http_error" if fetch["status"] else "no_connection"
                )
                yield dict(
                    crawl_id=crawl_id,
                    kind="detail",
                    url=url,
                    reason=reason,
                    products=len(products),
                )

    def crawl_diff(self):
        latest_by_shop = {}
        for crawl in self.walks():
            if crawl["stop_reason"] not in ("not_found", "empty") or not crawl["kept"]:
                continue
            products = [
                row
                for page in crawl["kept"]
                for row in page["products"]
                if row["detail_url"] != page["url"]
            ]
            current = {row["detail_url"]: row for row in reversed(products)}
            previous_id, previous = latest_by_shop.get(
                crawl["base_url"], (None, current)
            )
            latest_by_shop[crawl["base_url"]] = crawl["crawl_id"], current
            for url in {*previous, *current}:
                old = previous.get(url, {}).get("price")
                new = current.get(url, {}).get("price")
                if None in (old, new) or 0 != old != new != 0:
                    change_type = (
                        "added"
                        if old is None
                        else "removed" if new is None else "repriced"
                    )
                    change = dict(
                        crawl_id=crawl["crawl_id"],
                        previous_crawl_id=previous_id,
                        change_type=change_type,
                    )
                    yield change | dict(
                        detail_url=url,
                        title=(previous | current)[url]["title"],
                        old_price=old,
                        new_price=new,
                    )

    def shop_price_levels(self):
        for crawl in self.walks():
            if crawl["stop_reason"] not in ("not_found", "empty") or not crawl["kept"]:
                continue
            products = [
                (page["url"], row) for page in crawl["kept"] for row in page["products"]
            ]
            rows = {
                id(r) if r["detail_url"] == url else r["detail_url"]: r
                for url, r in reversed(products)
            }.values()
            prices, ratings = (
                [row[name] for row in rows if row[name]] for name in ("price", "rating")
            )
            yield select_fields(crawl, "base_url", "crawl_id") | dict(
                products=len(rows),
                in_stock_share=fmean(
                    row["availability"].lower().startswith("in stock") for row in rows
                ),
                unpriced=len(rows) - len(prices),
                typical_price=geometric_mean(prices) if prices else None,
                avg_rating=fmean(ratings) if ratings else None,
            )

    def cheapest_offers(self):
        by_shop = {
            c["base_url"]: c
            for c in self.walks()
            if c["stop_reason"] in ("not_found", "empty") and c["kept"]
        }
        offers = []
        for crawl in sorted(by_shop.values(), key=lambda crawl: crawl["crawl_id"]):
            products = [
                row
                for page in crawl["kept"]
                for row in page["products"]
                if row["detail_url"] != page["url"]
            ]
            for first, *_ in group_rows(products, "detail_url").values():
                if (title := (first["title"] or "").strip()) and first["price"]:
                    offers.append(first | dict(title=title, shop=crawl["base_url"]))
        for (title,), rows in group_rows(offers, "title").items():
            by_price = sorted(rows, key=lambda row: row["price"])
            best, *others = [
                row
                for row in by_price
                if row["availability"].lower().startswith("in stock")
            ] or [{}]
            yield dict(
                title=title,
                offers=len(rows),
                shops=len(group_rows(rows, "shop")),
                min_price=by_price[0]["price"],
                max_price=by_price[-1]["price"],
                best_shop=best.get("shop"),
                best_url=best.get("detail_url"),
                best_price=best.get("price"),
                rival_price=next(
                    (row["price"] for row in others if row["shop"] != best["shop"]),
                    None,
                ),
            )

    def title_collisions(self):
        products = [
            row | {"title": (row["title"] or "").strip()}
            for row in self.listing_products()
        ]
        for (crawl_id, title), rows in group_rows(
            products, "crawl_id", "title"
        ).items():
            urls = [row["detail_url"] for row in rows]
            prices = [row["price"] for row in rows]
            if title and len(set(urls)) > 1:
                stats = dict(
                    products=len(set(urls)),
                    listings=len(rows),
                    min_price=min(prices),
                    max_price=max(prices),
                )
                yield dict(
                    crawl_id=crawl_id,
                    title=title,
                    surviving_url=urls[-1],
                    surviving_price=prices[-1],
                ) | stats

    def stream_scrape_pages(self):
        details = group_rows(
            filter(succeeded, self.table("detail_pages")), "crawl_id", "url"
        )
        for fetch in self.table("listing_pages"):
            for product in parse_products(fetch):
                candidates = details[fetch["crawl_id"], product["detail_url"]]
                in_window = [
                    d
                    for d in candidates
                    if timedelta()
                    <= d["fetched_at"] - fetch["fetched_at"]
                    <= timedelta(hours=1)
                ]
                detail = in_window[-1] if in_window else None
                joined = dict(
                    detail_fetch_id=detail and detail["fetch_id"],
                    category=parse_category(detail),
                )
                yield select_fields(fetch, "fetch_id") | select_fields(
                    product, "item_pos", "title", "price", "detail_url"
                ) | joined

    @cache
    def messages(self):
        deduplicated = {
            (row["msg_offset"], row["msg_partition"], row["topic"]): row
            for row in self.table("topic_messages")
        }
        return [deduplicated[key] for key in sorted(deduplicated)]

    @cache
    def decoded(self):
        return [
            (message, decode(message))
            for message in self.messages()
            if message["topic"] in FIELDS
        ]

    def records(self, topic):
        return [
            m | fields
            for m, fields in self.decoded()
            if m["topic"] == topic and isinstance(fields, dict)
        ]

    def drain_api_topic(self):
        for row in self.records("books_api"):
            yield select_fields(row, "msg_partition", "msg_offset", *API_FIELDS) | {
                "source": "openlibrary"
            }

    def drain_scraped_topic(self):
        for row in self.records("books_scraping"):
            yield select_fields(row, "msg_partition", "msg_offset", *SHOP_FIELDS) | {
                "source": "books_to_scrape"
            }

    def rejected_messages(self):
        for message, reason in self.decoded():
            if isinstance(reason, str):
                yield select_fields(
                    message, "topic", "msg_partition", "msg_offset", "payload"
                ) | {"reason": reason}

    def recover_rejected_messages(self):
        newer_keys = set()
        for message, result in reversed(self.decoded()):
            repaired = message | {"payload": parse_repaired_payload(message["payload"])}
            fields = result if isinstance(result, dict) else decode(repaired)
            outcome, fields = (
                ("republished", fields)
                if isinstance(fields, dict)
                else ("rejected", {})
            )
            if fields and get_upsert_key(fields):
                outcome = (
                    "superseded"
                    if (message["topic"], get_upsert_key(fields)) in newer_keys
                    else outcome
                )
                newer_keys.add((message["topic"], get_upsert_key(fields)))
            if isinstance(result, str):
                position = select_fields(
                    message, "topic", "msg_partition", "msg_offset"
                )
                yield NULL_FIELDS | fields | position | dict(
                    reason=result, outcome=outcome
                )

    def drain_topics(self):
        for topic in FIELDS:
            total, records = sum(
                m["topic"] == topic for m in self.messages()
            ), self.records(topic)
            untitled = sum(row["title"] is None for row in records)
            yield dict(
                topic=topic,
                messages=total,
                accepted=len(records),
                rejected=total - len(records),
                untitled=untitled,
            )

    def rebuilt(self, topic):
        return upsert([], self.records(topic), FIELDS[topic])

    def compact_topics(self):
        for versions in (
            document["hits"] for topic in FIELDS for document in self.rebuilt(topic)
        ):
            latest = select_fields(
                versions[-1],
                "topic",
                "msg_partition",
                "msg_offset",
                "published_at",
                "payload",
            )
            yield latest | {"superseded": len(versions) - 1}

    def rebuild_from_topics(self):
        for document in (
            document for topic in FIELDS for document in self.rebuilt(topic)
        ):
            first = document["hits"][0]
            origin = dict(
                topic=first["topic"],
                first_partition=first["msg_partition"],
                first_offset=first["msg_offset"],
            )
            yield NULL_FIELDS | document["fields"] | origin | {
                "records": len(document["hits"])
            }

    def message_schema_drift(self):
        json_types = {
            type(None): "null",
            bool: "boolean",
            str: "string",
            list: "array",
            dict: "object",
        }
        times = defaultdict(list)
        for message in self.messages():
            parsed = parse_payload(message["payload"])
            for field, value in parsed.items() if isinstance(parsed, dict) else []:
                times[
                    message["topic"], field, json_types.get(type(value), "number")
                ].append(message["published_at"])
        for (topic, field, json_type), timestamps in times.items():
            stats = dict(
                messages=len(timestamps),
                first_seen=min(timestamps),
                last_seen=max(timestamps),
            )
            yield dict(
                topic=topic,
                field=field,
                json_type=json_type,
                known=field in FIELDS.get(topic, ()),
            ) | stats

    def streamed(self, target_table, topic):
        for document in upsert(
            self.table(target_table), self.records(topic), FIELDS[topic]
        ):
            origin = ("stored", -1, document["doc_id"])
            if document["doc_id"] is None:
                origin = (
                    "topic",
                    document["hits"][0]["msg_partition"],
                    document["hits"][0]["msg_offset"],
                )
            yield dict(
                zip(("origin", "origin_partition", "origin_id"), origin)
            ) | document["fields"]

    def stream_upsert_api(self):
        return self.streamed("stored_api", "books_api")

    def stream_upsert_scraped(self):
        return self.streamed("stored_scraped", "books_scraping")

    def stream_metrics_snapshot(self):
        return snapshot_rows(self.rebuilt("books_api"), self.rebuilt("books_scraping"))

    def stream_author_enrich(self):
        works = {
            row["title"]: row
            for row in self.table("stored_api")
            if row["title"] is not None
        }
        for row in self.records("books_scraping"):
            work = works.get(row["title"], {})
            author = "-" if work.get("author") is None else work["author"]
            record = select_fields(
                row, "msg_partition", "msg_offset", "title", "price", "category"
            )
            yield record | dict(
                matched=bool(work), author=author, year=work.get("year")
            )

    def stream_topic_rates(self):
        slide = timedelta(minutes=15)
        totals = defaultdict(Counter)
        for message, result in self.decoded():
            event_time = message["published_at"]
            latest_start = event_time - (event_time - event_time.min) % slide
            counts = dict(
                messages=1,
                rejected=int(isinstance(result, str)),
                payload_bytes=len(message["payload"] or b""),
            )
            for window_offset in range(4):
                totals[message["topic"], latest_start - window_offset * slide].update(
                    counts
                )
        for (topic, start), counts in totals.items():
            yield dict(
                topic=topic, window_start=start, window_end=start + 4 * slide, **counts
            )

    def after_daily_run(self):
        return (
            upsert(
                self.table("stored_api"),
                self.through_topic("books_api", self.extract_search_records()),
                API_FIELDS,
            ),
            upsert(
                self.table("stored_scraped"),
                self.through_topic("books_scraping", self.scrape_catalog()),
                SHOP_FIELDS,
            ),
        )

    def through_topic(self, topic, rows):
        return [
            row
            | decode(
                dict(
                    topic=topic,
                    payload=json.dumps(select_fields(row, *FIELDS[topic])).encode(),
                )
            )
            for row in rows
        ]

    def daily_catalog_run(self):
        return snapshot_rows(*self.after_daily_run())

    def daily_run_restart(self):
        for name, documents in zip(
            ("books_api", "books_scraped"), self.after_daily_run()
        ):
            yield from (
                NULL_FIELDS | document["fields"] | {"collection": name}
                for document in documents
            )

    def daily_run_next_day(self):
        sources = (
            (
                "api",
                "books_api",
                self.extract_search_records(),
                "search_responses",
                "response_id",
                "fetched_at",
            ),
            (
                "scraped",
                "books_scraping",
                self.scrape_catalog(),
                "crawls",
                "crawl_id",
                "started_at",
            ),
        )
        for feed, topic, records, table, id_col, time_col in sources:
            runs = {
                row[id_col]: 1 if row[time_col] < datetime(2026, 6, 15) else 2
                for row in self.table(table)
            }
            first, second = (
                self.through_topic(topic, [r for r in records if runs[r[id_col]] == n])
                for n in (1, 2)
            )
            stored = self.table(f"stored_{feed}")
            before, after = (
                upsert(stored, rows, FIELDS[topic]) for rows in (first, first + second)
            )
            for old, new in zip_longest(before, after):
                origin = dict(
                    added_run=0, origin_id=new["doc_id"], origin_page=0, origin_pos=0
                )
                if new["doc_id"] is None:
                    record = new["hits"][0]
                    position = dict(
                        origin_page=record.get("page_num", 0),
                        origin_pos=record.get("item_pos") or record["doc_pos"],
                    )
                    origin = (
                        dict(added_run=runs[record[id_col]], origin_id=record[id_col])
                        | position
                    )
                changed = old is None or old["fields"] != new["fields"]
                yield NULL_FIELDS | new["fields"] | origin | dict(
                    collection=f"books_{feed}", changed=changed
                )

    def run_stage_counts(self):
        for feed, documents in zip(("api", "scraped"), self.after_daily_run()):
            before = {row["doc_id"]: row for row in self.table(f"stored_{feed}")}
            upserted = [document for document in documents if document["hits"]]
            loaded = sum(
                not document["fields"].items()
                <= before.get(document["doc_id"], {}).items()
                for document in upserted
            )
            record_count = sum(len(document["hits"]) for document in upserted)
            yield dict(
                feed=feed,
                extracted=record_count,
                published=record_count,
                consumed=record_count,
                loaded=loaded,
            )

    def load_api_serial_matching(self):
        return upsert_serially(
            self.table("stored_api"),
            self.through_topic("books_api", self.table("api_feed")),
        )

    def work_identity_clusters(self):
        records = self.through_topic("books_api", self.table("api_feed"))
        rows_by_key = defaultdict(list)
        keys = {
            row["seq"]: {get_upsert_key(row), get_upsert_key(row | {"ol_id": None})}
            - {None}
            for row in records
        }
        for row in records:
            for key in keys[row["seq"]]:
                rows_by_key[key].append(row)
        visited = set()
        for root in (row for row in records if row["seq"] not in visited):
            cluster = [root]
            visited.add(root["seq"])
            for neighbor in (
                r
                for row in cluster
                for key in keys[row["seq"]]
                for r in rows_by_key.pop(key, [])
            ):
                if neighbor["seq"] not in visited:
                    visited.add(neighbor["seq"])
                    cluster.append(neighbor)
            id_count = len({row["ol_id"] for row in cluster if row["ol_id"]})
            yield from (
                dict(
                    seq=r["seq"],
                    cluster_id=root["seq"],
                    records=len(cluster),
                    work_ids=id_count,
                )
                for r in cluster
            )

    def spread_categories_by_author(self):
        category_by_title = {
            row["title"]: row["category"]
            for row in reversed(self.table("stored_scraped"))
            if row["title"] is not None
        }
        works = self.table("stored_api")
        authors = {
            row["doc_id"]: set((row["author"] or "").split(", ")) - {""}
            for row in works
        }
        new_labels = {
            row["doc_id"]: category_by_title[row["title"]]
            for row in works
            if category_by_title.get(row["title"]) not in (None, "", "unknown")
        }
        assigned, iteration = {}, 0
        while new_labels:
            assigned |= {
                doc_id: (category, iteration) for doc_id, category in new_labels.items()
            }
            votes_by_author, iteration, new_labels = (
                defaultdict(Counter),
                iteration + 1,
                {},
            )
            for doc_id, (category, _) in assigned.items():
                for author in authors[doc_id]:
                    votes_by_author[author][category] += 1
            for doc_id in authors.keys() - assigned.keys():
                if votes := sum(
                    (votes_by_author[author] for author in authors[doc_id]), Counter()
                ):
                    new_labels[doc_id] = max(sorted(votes), key=votes.get)
        for doc_id in authors:
            yield dict(
                zip(("category", "assigned_round"), assigned.get(doc_id, (None, None))),
                doc_id=doc_id,
            )

    def fuzzy_author_lookup(self):
        def normalize(title):
            lowered = unicodedata.normalize("NFC", title or "").lower()
            return "".join(
                char for char in lowered if char.isalpha() or char.isdecimal()
            )

        works = {
            normalize(row["title"]): row
            for row in self.table("stored_api")
            if normalize(row["title"])
        }
        for book in self.table("stored_scraped"):
            title_key = normalize(book["title"])
            if title_key in works:
                candidates = [works[title_key]]
            else:
                candidates = [
                    work
                    for key, work in works.items()
                    if title_key and within_one_edit(title_key, key)
                ]
            best = max(candidates, key=lambda work: work["doc_id"], default={})
            result = dict(
                api_doc_id=best.get("doc_id"),
                distance=int(title_key not in works) if candidates else None,
            )
            yield select_fields(book, "doc_id", "title") | result | {
                "author": "-" if best.get("author") is None else best["author"]
            }

    def saved_search_results(self):
        authors = {
            row["title"]: row["author"]
            for row in self.table("stored_api")
            if row["title"] is not None
        }
        catalog = [
            row
            | {
                "author": (
                    "-" if authors.get(row["title"]) is None else authors[row["title"]]
                )
            }
            for row in self.table("stored_scraped")
        ]
        for search in self.table("saved_searches"):
            result = dict(
                search_id=search["search_id"],
                valid=False,
                matches=None,
                first_doc_id=None,
                avg_price=None,
            )
            try:
                patterns = {
                    f: re.compile(search[f"{f}_pattern"], re.I)
                    for f in ("title", "author")
                    if search[f"{f}_pattern"]
                }
            except re.error:
                yield result
                continue
            matches = [
                row
                for row in catalog
                if search["category"] in (None, "", "(todas)", row["category"])
                and all(
                    row[field] is not None and pattern.search(row[field])
                    for field, pattern in patterns.items()
                )
            ]
            prices = [
                row["price"]
                for row in matches
                if row["price"] is not None and math.isfinite(row["price"])
            ]
            result |= dict(
                valid=True,
                matches=len(matches),
                first_doc_id=matches[0]["doc_id"] if matches else None,
            )
            yield result | {"avg_price": sum(prices) / len(prices) if prices else None}
