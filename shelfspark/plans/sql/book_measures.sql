SELECT *, 'price' AS measure, price AS amount FROM stored_scraped WHERE isfinite(price)
UNION ALL
SELECT *, 'rating', rating FROM stored_scraped WHERE rating IS NOT NULL
