"""Column expressions for stored HTTP requests. A null `status` indicates a connection failure."""

from pyspark.sql import Column
from pyspark.sql.functions import col, format_string, when


def fetch_succeeded() -> Column:
    return col("status") < 400


def fetch_failure_reason() -> Column:
    """Return 'no_connection', 'not_found' or 'http_error', or null if the request succeeded."""
    status = col("status")
    return (
        when(status.isNull(), "no_connection")
        .when(status == 404, "not_found")
        .when(status >= 400, "http_error")
    )


def page_url(base_url: Column, page_num: Column) -> Column:
    """Build the URL of a shop listing page. Page 1 is the base URL."""
    return when(page_num == 1, base_url).otherwise(
        format_string("%scatalogue/page-%d.html", base_url, page_num)
    )
