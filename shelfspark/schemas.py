"""Explicit schemas for all datasets that the jobs read."""

API_RECORD_SCHEMA = (
    "title STRING, author STRING, year INT, subjects ARRAY<STRING>, ol_id STRING"
)
SHOP_RECORD_SCHEMA = (
    "title STRING, price DOUBLE, availability STRING, rating INT, category STRING"
)

MESSAGE_SCHEMA = "topic STRING, msg_partition INT, msg_offset BIGINT, published_at TIMESTAMP_NTZ, payload BINARY"
MESSAGE_ID_COLUMNS = ("topic", "msg_partition", "msg_offset")
MESSAGE_COLUMNS = (*MESSAGE_ID_COLUMNS, "published_at", "payload")
REJECTED_MESSAGE_SCHEMA = (
    "topic STRING, msg_partition INT, msg_offset BIGINT, reason STRING, payload BINARY"
)

# doc_id is a document's position in its collection. first_seq and last_seq identify the records that inserted
# and last wrote it; both are null in a collection that this library has never loaded into.
METADATA_SCHEMA = "doc_id BIGINT, first_seq BIGINT, last_seq BIGINT"

# The same metadata for collections loaded from messages, where offset and partition replace the sequence number.
MESSAGE_SEQ_SCHEMA = "STRUCT<msg_offset: BIGINT, msg_partition: INT>"
MESSAGE_METADATA_SCHEMA = (
    f"doc_id BIGINT, first_seq {MESSAGE_SEQ_SCHEMA}, last_seq {MESSAGE_SEQ_SCHEMA}"
)

_FETCH_SCHEMA = "url STRING, fetched_at TIMESTAMP_NTZ, status INT, body STRING"

INPUT_SCHEMAS = {
    "search_responses": "response_id BIGINT, fetched_at TIMESTAMP_NTZ, subject STRING, status INT, body STRING",
    "crawls": "crawl_id BIGINT, base_url STRING, started_at TIMESTAMP_NTZ, max_pages INT",
    "listing_pages": f"fetch_id BIGINT, crawl_id BIGINT, page_num INT, {_FETCH_SCHEMA}",
    "detail_pages": f"fetch_id BIGINT, crawl_id BIGINT, {_FETCH_SCHEMA}",
    "api_feed": f"seq BIGINT, seen_at TIMESTAMP_NTZ, {API_RECORD_SCHEMA}",
    "scraped_feed": f"seq BIGINT, seen_at TIMESTAMP_NTZ, {SHOP_RECORD_SCHEMA}",
    "topic_messages": MESSAGE_SCHEMA,
    "stored_api": f"{METADATA_SCHEMA}, {API_RECORD_SCHEMA}",
    "stored_scraped": f"{METADATA_SCHEMA}, {SHOP_RECORD_SCHEMA}",
    "saved_searches": "search_id BIGINT, title_pattern STRING, author_pattern STRING, category STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

_TOP_LIST_SCHEMA = (
    "ARRAY<STRUCT<title: STRING, price: DOUBLE, rating: INT, category: STRING>>"
)

SNAPSHOT_SCHEMA = f"""
    generated_at STRING,
    totals STRUCT<books_api: BIGINT, books_scraped: BIGINT>,
    price_stats STRUCT<avg_price: DOUBLE, max_price: DOUBLE, min_price: DOUBLE, count: BIGINT>,
    ratings_distribution MAP<STRING, BIGINT>,
    category_counts MAP<STRING, BIGINT>,
    top_10_most_expensive {_TOP_LIST_SCHEMA},
    top_10_best_rated {_TOP_LIST_SCHEMA}
"""
