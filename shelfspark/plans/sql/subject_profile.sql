WITH mentions AS (
    SELECT subject, offers.doc_id AS offer_id, price, category
    FROM @work_subjects LEFT JOIN @first_offer_per_title AS offers USING (title)
),
leaders AS (
    SELECT subject, category AS top_category, count(*) AS votes
    FROM mentions
    WHERE category NOT IN ('', 'unknown')
    GROUP BY subject, category
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY count(*) DESC, category) = 1
)
SELECT
    subject,
    count(*) AS works,
    count(offer_id) AS offered,
    avg(price) FILTER (isfinite(price) AND price > 0) AS avg_price,
    top_category,
    coalesce(votes, 0) AS top_category_works
FROM mentions LEFT JOIN leaders USING (subject)
GROUP BY subject, top_category, votes
