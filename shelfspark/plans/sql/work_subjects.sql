SELECT DISTINCT doc_id, title, lower(regexp_replace(raw, white_space, '', 'g')) AS subject
FROM (SELECT doc_id, title, unnest(subjects) AS raw FROM stored_api), @padding_patterns
WHERE subject <> ''
