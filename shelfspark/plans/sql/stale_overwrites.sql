WITH records AS (SELECT * FROM @normalized_shop_records WHERE title IS NOT NULL),
winner AS (SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY title ORDER BY seq DESC) = 1),
newest AS (SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY title ORDER BY seen_at DESC, seq DESC) = 1)
SELECT
    title,
    winner.seq AS winner_seq,
    winner.seen_at AS winner_seen_at,
    winner.price AS winner_price,
    newest.seq AS newest_seq,
    newest.seen_at AS newest_seen_at,
    newest.price AS newest_price,
    winner.price <> newest.price OR winner.availability <> newest.availability
        OR winner.rating <> newest.rating OR winner.category <> newest.category AS differs
FROM winner JOIN newest USING (title)
WHERE winner.seen_at < newest.seen_at
