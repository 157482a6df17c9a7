SELECT
    seq,
    seen_at,
    nullif(regexp_replace(title, padding, '', 'g'), '') AS title,
    nullif(regexp_replace(author, padding, '', 'g'), '') AS author,
    nullif(year, 0) AS year,
    coalesce(subjects, []) AS subjects,
    ol_id
FROM api_feed, @padding_patterns
