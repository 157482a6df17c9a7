SELECT
    kind,
    fetched_at::DATE AS fetch_date,
    count(*) AS requests,
    count(*) FILTER (status < 400) AS ok,
    count(*) FILTER (status = 404) AS not_found,
    count(*) FILTER (status BETWEEN 400 AND 499 AND status <> 404) AS client_errors,
    count(*) FILTER (status >= 500) AS server_errors,
    count(*) FILTER (status IS NULL) AS no_connection,
    (client_errors + server_errors + no_connection) / requests AS failure_rate,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (
    SELECT 'search' AS kind, fetched_at, status, body FROM search_responses
    UNION ALL SELECT 'listing', fetched_at, status, body FROM listing_pages
    UNION ALL SELECT 'detail', fetched_at, status, body FROM detail_pages
)
GROUP BY kind, fetch_date
