SELECT * FROM label_review_sentiment
