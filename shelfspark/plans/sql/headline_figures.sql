-- The input tables hold no snapshot.
SELECT
    (SELECT count(*) FROM stored_api) AS api_books,
    (SELECT count(*) FROM stored_scraped) AS scraped_books,
    0::DOUBLE AS avg_price,
    0::DOUBLE AS max_price,
    '£0.00' AS avg_label,
    '£0.00' AS max_label,
    NULL::VARCHAR AS generated_at
