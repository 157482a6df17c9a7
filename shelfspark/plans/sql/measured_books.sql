SELECT
    * REPLACE (coalesce(nullif(category, ''), 'unknown') AS category),
    CASE WHEN isfinite(price) AND price > 0 THEN price END AS real_price,
    CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS star_rating
FROM stored_scraped
