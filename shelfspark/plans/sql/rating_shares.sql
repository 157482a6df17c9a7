SELECT rating, count(*) AS books, count(*) / (SELECT count(rating) FROM stored_scraped) AS "share"
FROM stored_scraped
WHERE rating IS NOT NULL
GROUP BY rating
