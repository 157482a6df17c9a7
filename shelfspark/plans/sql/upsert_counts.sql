WITH compared AS (
    SELECT 'books_api' AS collection, doc_id, records, was IS DISTINCT FROM becomes AS differs FROM @api_load_comparison
    UNION ALL
    SELECT 'books_scraped', doc_id, records, was IS DISTINCT FROM becomes FROM @shop_load_comparison
)
SELECT
    collection,
    coalesce(sum(compared.records), 0)::BIGINT AS records,
    count(compared.records) FILTER (doc_id IS NOT NULL) AS "matched",
    count(doc_id) FILTER (differs) AS modified,
    count(differs) FILTER (doc_id IS NULL) AS inserted,
    count(*) FILTER (differs) AS affected,
    count(differs) AS documents
FROM (VALUES ('books_api'), ('books_scraped')) AS collections (collection)
LEFT JOIN compared USING (collection)
GROUP BY collection
