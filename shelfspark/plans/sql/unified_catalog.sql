WITH titles AS (
    SELECT title, count(*) FILTER (in_shop) AS shop_docs, count(*) FILTER (NOT in_shop) AS api_docs
    FROM (SELECT title, true AS in_shop FROM stored_scraped UNION ALL SELECT title, false FROM stored_api)
    WHERE title IS NOT NULL
    GROUP BY title
)
SELECT
    CASE WHEN api_docs = 0 THEN 'shop_only' WHEN shop_docs = 0 THEN 'api_only' ELSE 'both' END AS presence,
    shop_docs, api_docs, title, author, year, subjects, ol_id, price, availability, rating, category
FROM titles LEFT JOIN @last_work_per_title USING (title) LEFT JOIN @first_offer_per_title USING (title)
