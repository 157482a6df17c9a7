SELECT if(doc_id IS NULL, 'feed', 'stored') AS origin, coalesce(doc_id, first_seq) AS origin_id, unnest(becomes)
FROM @api_load_comparison
