SELECT
    if(doc_id IS NULL, 'insert', 'update') AS change_type,
    coalesce(doc_id, first_seq) AS origin_id,
    becomes.title,
    was.price AS old_price,
    becomes.price AS new_price,
    was.availability AS old_availability,
    becomes.availability AS new_availability,
    was.rating AS old_rating,
    becomes.rating AS new_rating,
    was.category AS old_category,
    becomes.category AS new_category
FROM @shop_load_comparison
WHERE was IS DISTINCT FROM becomes
