SELECT * EXCLUDE (n_links) FROM (${near_duplicate_links})
