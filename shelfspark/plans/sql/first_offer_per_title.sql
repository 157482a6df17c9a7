SELECT * FROM stored_scraped
WHERE title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title ORDER BY doc_id) = 1
