WITH keyed AS (
    SELECT
        'books_api' AS collection,
        doc_id,
        title,
        if(ol_id <> '', [ol_id], [title, author]) AS match_key,
        dense_rank() OVER (ORDER BY title, author, year, subjects, ol_id) AS content
    FROM stored_api
    WHERE ol_id <> '' OR (title IS NOT NULL AND author IS NOT NULL)
    UNION ALL
    SELECT 'books_scraped', doc_id, title, [title], dense_rank() OVER (ORDER BY price, availability, rating, category)
    FROM stored_scraped
    WHERE title IS NOT NULL
)
SELECT
    collection,
    doc_id,
    title,
    first_value(doc_id) OVER same_key AS live_doc_id,
    content <> first_value(content) OVER same_key AS differs
FROM keyed
WINDOW same_key AS (PARTITION BY collection, match_key ORDER BY doc_id)
QUALIFY doc_id > live_doc_id
