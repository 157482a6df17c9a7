SELECT
    category,
    count(*) AS books,
    (row_number() OVER (ORDER BY count(*) DESC, category))::INT AS bar_pos,
    (row_number() OVER (ORDER BY category))::INT AS option_pos
FROM stored_scraped
WHERE category IS NOT NULL
GROUP BY category
