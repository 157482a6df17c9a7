SELECT
    if(doc_id IS NULL, 'feed', 'stored') AS origin,
    coalesce(doc_id, first_seq) AS origin_id,
    becomes.title,
    becomes.price,
    was.availability,
    was.rating,
    was.category
FROM @shop_load_comparison
