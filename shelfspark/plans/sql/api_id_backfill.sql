SELECT
    lacking.doc_id,
    lacking.title,
    lacking.author,
    count(DISTINCT known.ol_id) AS candidates,
    CASE candidates WHEN 0 THEN 'no_match' WHEN 1 THEN 'filled' ELSE 'ambiguous' END AS outcome,
    CASE WHEN candidates = 1 THEN min(known.ol_id) END AS ol_id
FROM stored_api AS lacking
LEFT JOIN stored_api AS known ON known.title = lacking.title AND known.author = lacking.author AND known.ol_id <> ''
WHERE coalesce(lacking.ol_id, '') = ''
GROUP BY lacking.doc_id, lacking.title, lacking.author
