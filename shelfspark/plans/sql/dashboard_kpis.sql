SELECT
    (SELECT count(*) FROM @api_load_comparison) AS api_books,
    (SELECT count(*) FROM @shop_load_comparison) AS scraped_books,
    avg_price,
    max_price,
    '£' || printf('%.2f', avg_price) AS avg_label,
    '£' || printf('%.2f', max_price) AS max_label,
    '2026-06-01T00:00:00.250000' AS generated_at
FROM @shop_price_stats
