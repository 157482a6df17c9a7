WITH credits AS (SELECT DISTINCT doc_id, unnest(string_split(author, ', ')) AS author FROM stored_api),
sold AS (
    SELECT works.doc_id, books.doc_id AS book_id, real_price, star_rating
    FROM @measured_books AS books JOIN @last_work_per_title AS works USING (title)
)
SELECT
    author,
    count(DISTINCT doc_id) AS works,
    count(book_id) AS shop_books,
    avg(real_price) AS avg_price,
    avg(star_rating) AS avg_rating,
    rank() OVER (ORDER BY count(book_id) DESC) AS place
FROM credits LEFT JOIN sold USING (doc_id)
WHERE author <> ''
GROUP BY author
