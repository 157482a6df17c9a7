SELECT
    measure,
    (row_number() OVER (PARTITION BY measure ORDER BY amount, doc_id))::INT AS bar_pos,
    doc_id,
    title,
    category,
    amount
FROM (SELECT * FROM @book_measures QUALIFY row_number() OVER (PARTITION BY measure ORDER BY amount DESC, doc_id) <= 10)
