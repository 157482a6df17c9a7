WITH books AS (
    SELECT * FROM @normalized_shop_records
    WHERE title IS NOT NULL AND seen_at <= TIMESTAMP '2026-06-15'
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY seen_at DESC, seq DESC) = 1
),
works AS (
    SELECT title, author FROM @normalized_api_records
    WHERE seen_at <= TIMESTAMP '2026-06-15'
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY seen_at DESC, seq DESC) = 1
)
SELECT title, price, availability, rating, category, seen_at, coalesce(author, '-') AS author
FROM books LEFT JOIN works USING (title)
