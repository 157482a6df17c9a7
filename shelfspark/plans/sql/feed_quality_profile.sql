WITH texts AS (
    SELECT 'api' AS feed, seen_at, field, raw
    FROM api_feed UNPIVOT INCLUDE NULLS (raw FOR field IN (title, author, ol_id))
    UNION ALL
    SELECT 'scraped', seen_at, field, raw
    FROM scraped_feed UNPIVOT INCLUDE NULLS (raw FOR field IN (title, availability, category))
),
checks AS (
    SELECT
        feed,
        seen_at,
        field,
        regexp_replace(raw, padding, '', 'g') = ''
            OR (field IN ('availability', 'category') AND raw = 'unknown') AS blank,
        regexp_matches(raw, padding) AS odd
    FROM texts, @padding_patterns
    UNION ALL SELECT 'api', seen_at, 'year', year = 0, year < 0 OR year > year(seen_at) FROM api_feed
    UNION ALL SELECT 'api', seen_at, 'subjects', len(subjects) = 0, list_unique(subjects) < len(subjects) FROM api_feed
    UNION ALL SELECT 'scraped', seen_at, 'price', price = 0, price < 0 OR NOT isfinite(price) FROM scraped_feed
    UNION ALL SELECT 'scraped', seen_at, 'rating', rating = 0, rating NOT BETWEEN 1 AND 5 FROM scraped_feed
)
SELECT
    feed,
    seen_at::DATE AS seen_date,
    field,
    count(*) AS records,
    count(*) FILTER (blank IS NULL) AS null_values,
    count(*) FILTER (blank) AS placeholders,
    count(*) FILTER (NOT blank AND odd) AS suspect,
    count(*) FILTER (NOT blank AND NOT odd) AS clean
FROM checks
GROUP BY ALL
