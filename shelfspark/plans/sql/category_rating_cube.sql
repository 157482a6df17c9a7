WITH labelled AS (
    SELECT
        category AS shelf,
        coalesce(star_rating::VARCHAR, 'none') AS star_label,
        CASE
            WHEN regexp_matches(availability, '^[Ii][Nn] [Ss][Tt][Oo][Cc][Kk]') THEN 'in'
            WHEN regexp_matches(availability, '^[Oo][Uu][Tt] [Oo][Ff] [Ss][Tt][Oo][Cc][Kk]') THEN 'out'
            ELSE 'other'
        END AS stock_label,
        real_price
    FROM @measured_books
)
SELECT
    grouping(shelf, star_label, stock_label)::INT AS rolled_up,
    coalesce(shelf, '(all)') AS category,
    coalesce(star_label, '(all)') AS stars,
    coalesce(stock_label, '(all)') AS stock,
    count(*) AS books,
    avg(real_price) AS avg_price,
    min(real_price) AS min_price,
    max(real_price) AS max_price
FROM labelled
GROUP BY CUBE (shelf, star_label, stock_label)
HAVING count(*) > 0
