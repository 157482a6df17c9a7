WITH closing AS (
    SELECT title, category, price, seen_at::DATE AS seen_date
    FROM @normalized_shop_records
    WHERE title IS NOT NULL AND price > 0
    QUALIFY row_number() OVER (PARTITION BY title, seen_at::DATE ORDER BY seen_at DESC, seq DESC) = 1
),
factors AS (
    SELECT today.category, today.seen_date, count(*) AS "matched", geomean(today.price / yesterday.price) AS day_factor
    FROM closing AS today
    JOIN closing AS yesterday ON yesterday.title = today.title AND yesterday.seen_date = today.seen_date - 1
    GROUP BY today.category, today.seen_date
)
SELECT *, 100 * product(day_factor) OVER (PARTITION BY category ORDER BY seen_date) AS price_index FROM factors
