"""Reconstruct the history of shop books from the observation feed, since the upsert overwrites earlier values.

All functions take normalized records with `seq` and `seen_at`. Records can arrive late, so events are ordered by
`seen_at`, then `seq`. Windows partitioned by title either use `SlicedWindow` or have at most one row per calendar date.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    exp,
    explode_outer,
    lead,
    log,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from shelfspark.feeds import SHOP
from shelfspark.functions.books import STAR_RATINGS, author_or_placeholder, stock_status
from shelfspark.functions.times import seconds_between, timestamp_literal, utc_date
from shelfspark.operators.frames import last_row_per_group, skew_join
from shelfspark.operators.ordered import SlicedWindow, lag, run_length_encode

EVENT_ORDER_COLUMNS = ("seen_at", "seq")
TRACKED_COLUMNS = tuple(field for field in SHOP.fields if field != "title")


def filter_with_title(records: DataFrame) -> DataFrame:
    return records.filter(col("title").isNotNull())


def filter_with_price(records: DataFrame) -> DataFrame:
    """Return the records that have a title and a positive price."""
    return filter_with_title(records).filter(col("price") > 0)


def price_changes(records: DataFrame) -> DataFrame:
    """Return the records whose price differs from the book's previous price."""
    prices = filter_with_price(records).select("title", *EVENT_ORDER_COLUMNS, "price")
    with_previous = SlicedWindow(prices, ["title"], EVENT_ORDER_COLUMNS).scan(
        prices, old=lag(struct("seen_at", "price"))
    )
    return with_previous.filter(col("price") != col("old.price")).select(
        "seq",
        "title",
        "seen_at",
        col("old.seen_at").alias("previous_seen_at"),
        col("old.price").alias("old_price"),
        col("price").alias("new_price"),
        (col("price") / col("old.price")).alias("ratio"),
    )


def book_versions(records: DataFrame) -> DataFrame:
    """Build each book's SCD Type 2 history, with a numbered version and validity period per run of unchanged values."""
    return run_length_encode(
        filter_with_title(records).select(
            "title", *EVENT_ORDER_COLUMNS, *TRACKED_COLUMNS
        ),
        ["title"],
        EVENT_ORDER_COLUMNS,
        TRACKED_COLUMNS,
    ).select(
        "title",
        col("run_number").alias("version"),
        *TRACKED_COLUMNS,
        col("run_length").alias("records"),
        col("seen_at").alias("valid_from"),
        col("next_run.seen_at").alias("valid_to"),
        col("next_run").isNull().alias("is_current"),
    )


def update_version_history(
    versions: DataFrame, records: DataFrame, new_records: DataFrame
) -> DataFrame:
    """Incrementally update stored versions with `new_records`, which must already be included in `records`.

    A late-arriving record can split or merge any of a book's versions, so affected books are recomputed in full.
    """
    affected_titles = filter_with_title(new_records).select("title").distinct()
    recomputed_versions = book_versions(
        skew_join(records, affected_titles, "title", "left_semi")
    )
    return skew_join(versions, affected_titles, "title", "left_anti").unionByName(
        recomputed_versions
    )


def stockout_spells(records: DataFrame) -> DataFrame:
    """Find each book's out-of-stock periods. Records with an unrecognized stock status do not interrupt a period."""
    statuses = filter_with_title(records).select(
        "title", *EVENT_ORDER_COLUMNS, stock_status(col("availability")).alias("stock")
    )
    periods = run_length_encode(
        statuses.filter(col("stock") != "other"),
        ["title"],
        EVENT_ORDER_COLUMNS,
        ["stock"],
    )
    return periods.filter(col("stock") == "out").select(
        "title",
        col("seq").alias("first_seq"),
        col("seen_at").alias("started_at"),
        col("run_length").alias("records"),
        col("next_run.seen_at").alias("restocked_at"),
        (
            seconds_between(col("seen_at"), col("next_run.seen_at")).cast("double")
            / 3600
        ).alias("hours_out"),
    )


def stale_overwrites(records: DataFrame) -> DataFrame:
    """Find books whose last-arriving record, which the upsert keeps, is not the latest by event time."""
    output_cols = ("seq", "seen_at", "price")
    record = struct(*output_cols, struct(*TRACKED_COLUMNS).alias("values"))
    latest_records = (
        filter_with_title(records)
        .groupBy("title")
        .agg(
            max_by(record, "seq").alias("winner"),
            max_by(record, _event_order_key()).alias("newest"),
        )
    )
    return latest_records.filter(col("winner.seen_at") < col("newest.seen_at")).select(
        "title",
        *(
            col(prefix)[name].alias(f"{prefix}_{name}")
            for prefix in ("winner", "newest")
            for name in output_cols
        ),
        (col("winner.values") != col("newest.values")).alias("differs"),
    )


def catalog_as_of(
    shop_records: DataFrame, api_records: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a point-in-time catalog with authors at event time `as_of`, including late-arriving records."""

    def get_latest_records(records: DataFrame, *fields: str) -> DataFrame:
        eligible_records = filter_with_title(records).filter(
            col("seen_at") <= timestamp_literal(as_of)
        )
        return last_row_per_group(
            eligible_records, ["title"], _event_order_key(), fields
        )

    books = get_latest_records(shop_records, *TRACKED_COLUMNS, "seen_at").join(
        get_latest_records(api_records, "author"), "title", "left"
    )
    return books.withColumn("author", author_or_placeholder())


def category_price_index(records: DataFrame) -> DataFrame:
    """Compute a chained price index (base 100) per category from books that have a price on two consecutive days."""
    closing_prices = (
        filter_with_price(records)
        .groupBy("title", utc_date("seen_at").alias("seen_date"))
        .agg(
            max_by(
                struct(log("price").alias("log_price"), "category"), _event_order_key()
            ).alias("closing")
        )
    )
    title_window = Window.partitionBy("title").orderBy("seen_date")
    is_consecutive_day = F.lag("seen_date").over(title_window) == date_sub(
        "seen_date", 1
    )
    log_change = when(
        is_consecutive_day,
        col("closing.log_price") - F.lag("closing.log_price").over(title_window),
    )
    daily_changes = (
        closing_prices.select(
            "closing.category", "seen_date", log_change.alias("log_change")
        )
        .dropna(subset="log_change")
        .groupBy("category", "seen_date")
        .agg(count("*").alias("matched"), avg("log_change").alias("log_factor"))
    )
    cumulative_log_factor = F.sum("log_factor").over(
        Window.partitionBy("category").orderBy("seen_date")
    )
    index_cols = {
        "day_factor": exp("log_factor"),
        "price_index": 100 * exp(cumulative_log_factor),
    }
    return daily_changes.withColumns(index_cols).drop("log_factor")


def daily_metrics(records: DataFrame) -> DataFrame:
    """Compute the collection's book count, price statistics and rating counts as of the end of each observed date.

    To avoid rebuilding the collection for every date, each record kept by the upsert gets a validity interval. Records
    are aggregated per interval, and only those aggregates are exploded across their dates.
    """
    dated_records = records.select(
        "title", "seq", "price", "rating", utc_date("seen_at").alias("since")
    )
    latest_per_day = (
        filter_with_title(dated_records)
        .groupBy("title", "since")
        .agg(
            F.max("seq").alias("seq"),
            max_by("price", "seq").alias("price"),
            max_by("rating", "seq").alias("rating"),
        )
    )
    title_window = Window.partitionBy("title").orderBy("since")
    effective_records = (
        latest_per_day.withColumn("wins", col("seq") == F.max("seq").over(title_window))
        .filter("wins")
        .withColumn("until", lead("since").over(title_window))
    )
    rating_cols = [f"rating_{stars}" for stars in STAR_RATINGS]
    interval_stats = (
        effective_records.unionByName(
            dated_records.filter(col("title").isNull()), allowMissingColumns=True
        )
        .groupBy("since", "until")
        .agg(
            count("*").alias("books"),
            F.sum("price").alias("price_sum"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            *(
                count_if(col("rating") == stars).alias(name)
                for stars, name in zip(STAR_RATINGS, rating_cols)
            ),
        )
    )
    observed_dates = (
        dated_records.select("since")
        .distinct()
        .agg(sort_array(collect_list("since")))
        .scalar()
    )
    start_pos, end_pos = (
        array_position("dates", col(name)) for name in ("since", "until")
    )
    interval_dates = F.slice(
        "dates", start_pos, coalesce(end_pos, size("dates") + 1) - start_pos
    )
    daily_stats = (
        interval_stats.withColumn("dates", observed_dates)
        .withColumn("seen_date", explode_outer(interval_dates))
        .groupBy("seen_date")
        .agg(
            F.sum("books").alias("books"),
            (F.sum("price_sum") / F.sum("books")).alias("avg_price"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            *(F.sum(name).alias(name) for name in rating_cols),
        )
    )
    new_books = (
        col("books") - F.lag("books", default=0).over(Window.orderBy("seen_date"))
    ).alias("new_books")
    return daily_stats.select(
        "seen_date",
        "books",
        new_books,
        "avg_price",
        "min_price",
        "max_price",
        *rating_cols,
    )


def _event_order_key() -> Column:
    return struct(*EVENT_ORDER_COLUMNS)
