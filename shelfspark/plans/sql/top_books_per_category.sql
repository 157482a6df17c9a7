SELECT
    shelf AS category,
    measure,
    (row_number() OVER (PARTITION BY shelf, measure ORDER BY amount DESC, doc_id))::INT AS place,
    doc_id,
    title,
    price,
    rating
FROM (SELECT *, coalesce(nullif(category, ''), 'unknown') AS shelf FROM @book_measures)
QUALIFY place <= 10
