SELECT * FROM review_sentiment_ratio
