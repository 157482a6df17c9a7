WITH entries AS (
    SELECT
        *,
        {'title': title, 'author': author, 'year': year, 'subjects': subjects, 'ol_id': ol_id} AS fields,
        CASE
            WHEN ol_id <> '' THEN ['id', ol_id]
            WHEN title IS NOT NULL AND author IS NOT NULL THEN ['pair', title, author]
            ELSE ['none', concat(doc_id, '/', seq)]
        END AS match_key
    FROM (SELECT * FROM stored_api UNION ALL BY NAME SELECT * FROM @normalized_api_records)
),
winners AS (
    SELECT match_key, min(seq) AS first_seq, count(*) AS records, arg_max(fields, seq) AS fields
    FROM entries WHERE seq IS NOT NULL GROUP BY match_key
),
documents AS (
    SELECT doc_id, fields, CASE WHEN doc_id = min(doc_id) OVER (PARTITION BY match_key) THEN match_key END AS target
    FROM entries WHERE doc_id IS NOT NULL
)
SELECT doc_id, first_seq, records, documents.fields AS was, coalesce(winners.fields, documents.fields) AS becomes
FROM documents FULL JOIN winners ON target = match_key
