WITH panels (panel, slot, label, amount) AS (
    SELECT 'kpi', 1, 'books_api', count(*)::DOUBLE FROM stored_api
    UNION ALL SELECT 'kpi', 2, 'books_scraped', count(*) FROM stored_scraped
    UNION ALL SELECT 'kpi', 3, 'avg_price', avg_price FROM @shop_price_stats
    UNION ALL SELECT 'kpi', 4, 'max_price', max_price FROM @shop_price_stats
    UNION ALL SELECT 'price_histogram', bin, NULL, books FROM @price_histogram
    UNION ALL SELECT 'categories', bar_pos, category, books FROM @category_frequency
    UNION ALL SELECT 'ratings', row_number() OVER (ORDER BY rating), rating::VARCHAR, books FROM @rating_shares
    UNION ALL SELECT 'top_' || measure, bar_pos, title, amount FROM @top_chart_series
    UNION ALL SELECT 'category_options', 1, '(todas)', NULL
    UNION ALL SELECT 'category_options', option_pos + 1, category, NULL FROM @category_frequency
    UNION ALL SELECT 'catalog', 1, NULL, count(*) FROM @catalog_with_authors
)
SELECT panel, slot::INT AS slot, label, amount FROM panels
