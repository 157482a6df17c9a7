WITH winners AS (
    SELECT
        title,
        min(seq) AS first_seq,
        count(*) AS records,
        arg_max(struct_pack(title, price, availability, rating, category), seq) AS fields
    FROM @normalized_shop_records
    GROUP BY title, CASE WHEN title IS NULL THEN seq END
),
documents AS (
    SELECT
        doc_id,
        struct_pack(title, price, availability, rating, category) AS fields,
        CASE WHEN doc_id = min(doc_id) OVER (PARTITION BY title) THEN title END AS target
    FROM stored_scraped
)
SELECT doc_id, first_seq, records, documents.fields AS was, coalesce(winners.fields, documents.fields) AS becomes
FROM documents FULL JOIN winners ON target = title
