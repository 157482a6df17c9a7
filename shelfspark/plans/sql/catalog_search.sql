SELECT * FROM @catalog_with_authors
WHERE regexp_matches(title, 'the .*(of|at) |é', 'i')
    AND regexp_matches(author, '^[a-m]|^-$', 'i')
    AND category = 'crime novels'
