SELECT
    seq,
    seen_at,
    nullif(regexp_replace(title, padding, '', 'g'), '') AS title,
    CASE WHEN isfinite(price) THEN price ELSE 0 END AS price,
    regexp_replace(coalesce(nullif(availability, ''), 'unknown'), padding, '', 'g') AS availability,
    coalesce(rating, 0) AS rating,
    lower(regexp_replace(coalesce(nullif(category, ''), 'unknown'), padding, '', 'g')) AS category
FROM scraped_feed, @padding_patterns
