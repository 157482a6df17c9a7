WITH mentions AS (SELECT doc_id, subject, count(*) OVER (PARTITION BY subject) AS works FROM @work_subjects)
SELECT
    a.subject AS subject_a,
    b.subject AS subject_b,
    count(*) AS together,
    a.works AS works_a,
    b.works AS works_b,
    count(*) * (SELECT count(DISTINCT doc_id) FROM mentions) / (a.works * b.works) AS lift
FROM mentions AS a JOIN mentions AS b ON a.doc_id = b.doc_id AND a.subject < b.subject
GROUP BY a.subject, b.subject, a.works, b.works
HAVING count(*) >= 3
