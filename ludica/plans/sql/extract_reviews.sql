SELECT * FROM extract_reviews
