SELECT * EXCLUDE (seen_at), 'openlibrary' AS source FROM @normalized_api_records
