SELECT
    printf('%.2f', coalesce(avg(price), 0))::DOUBLE AS avg_price,
    coalesce(max(price), 0) AS max_price,
    coalesce(min(price), 0) AS min_price,
    count(*)::DOUBLE AS "count"
FROM stored_scraped
WHERE isfinite(price)
