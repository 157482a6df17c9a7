SELECT 'books_api' AS collection, title, author, year, subjects, ol_id FROM stored_api
UNION ALL BY NAME
SELECT
    'books_scraped' AS collection,
    title,
    CASE WHEN isfinite(price) THEN price END AS price,
    availability,
    rating,
    category
FROM stored_scraped
