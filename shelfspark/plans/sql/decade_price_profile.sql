SELECT
    coalesce((floor(nullif(year, 0) / 10) * 10)::BIGINT::VARCHAR, 'unknown') AS decade,
    count(*) AS books,
    avg(real_price) AS avg_price,
    avg(star_rating) AS avg_rating
FROM @measured_books LEFT JOIN @last_work_per_title USING (title)
GROUP BY 1
