WITH prices AS (SELECT price FROM stored_scraped WHERE isfinite(price)),
bounds AS (SELECT min(price) AS lo, max(price) AS hi FROM prices HAVING count(*) > 0),
binned AS (SELECT if(lo = hi, 1, least(floor(30 * (price - lo) / (hi - lo)) + 1, 30)) AS found FROM prices, bounds)
SELECT
    bin::INT AS bin,
    lo + (bin - 1) * (hi - lo) / 30 AS bin_start,
    lo + bin * (hi - lo) / 30 AS bin_end,
    (SELECT count(*) FROM binned WHERE found = bin) AS books
FROM range(1, 31) AS bins (bin), bounds
