WITH marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY title ORDER BY seen_at, seq) AS starts
    FROM (SELECT *, struct_pack(price, availability, rating, category) AS state FROM @normalized_shop_records)
    WHERE title IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY title ORDER BY seen_at, seq) AS "version" FROM marked
)
SELECT
    title, "version", price, availability, rating, category,
    count(*) AS records,
    min(seen_at) AS valid_from,
    lead(min(seen_at)) OVER by_version AS valid_to,
    lead("version") OVER by_version IS NULL AS is_current
FROM numbered
GROUP BY title, "version", price, availability, rating, category
WINDOW by_version AS (PARTITION BY title ORDER BY "version")
