SELECT doc_id, title, last_seen_at, if(cutoff IS NULL OR last_seen_at >= cutoff, 'kept', 'archived') AS outcome
FROM stored_scraped
LEFT JOIN (SELECT title, max(seen_at) AS last_seen_at FROM @normalized_shop_records GROUP BY title) USING (title),
(SELECT max(seen_at) - INTERVAL 168 HOUR AS cutoff FROM scraped_feed)
