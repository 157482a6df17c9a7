WITH states AS (
    SELECT title, seq, seen_at, regexp_matches(availability, '^[Ii][Nn] [Ss][Tt][Oo][Cc][Kk]') AS in_stock
    FROM @normalized_shop_records
    WHERE title IS NOT NULL
        AND (in_stock OR regexp_matches(availability, '^[Oo][Uu][Tt] [Oo][Ff] [Ss][Tt][Oo][Cc][Kk]'))
),
-- Counted backwards, a spell shares its number with the record that ends it.
numbered AS (
    SELECT *, count(*) FILTER (in_stock) OVER (PARTITION BY title ORDER BY seen_at DESC, seq DESC) AS spell FROM states
)
SELECT
    title,
    first(seq ORDER BY seen_at, seq) AS first_seq,
    min(seen_at) AS started_at,
    count(*) FILTER (NOT in_stock) AS records,
    max(seen_at) FILTER (in_stock) AS restocked_at,
    (epoch_us(restocked_at) - epoch_us(started_at)) / 3600e6 AS hours_out
FROM numbered
GROUP BY title, spell
HAVING records > 0
