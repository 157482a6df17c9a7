SELECT * EXCLUDE (seen_at), 'books_to_scrape' AS source FROM @normalized_shop_records
