SELECT books.*, coalesce(works.author, '-') AS author
FROM stored_scraped AS books LEFT JOIN @last_work_per_title AS works ON books.title = works.title
