SELECT
    category,
    count(*) AS books,
    count(real_price) AS priced,
    min(real_price) AS min_price,
    quantile_cont(real_price, 0.25) AS p25,
    quantile_cont(real_price, 0.5) AS p50,
    quantile_cont(real_price, 0.75) AS p75,
    max(real_price) AS max_price,
    avg(real_price) AS avg_price,
    stddev_samp(real_price) AS sd_price,
    avg(star_rating) AS avg_rating
FROM @measured_books
GROUP BY category
