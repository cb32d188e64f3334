SELECT CAST(row_number() OVER (ORDER BY reviews DESC, user_id ASC) AS INTEGER) AS rank,
       user_id, reviews, games
FROM (SELECT user_id, count(*) AS reviews, count(DISTINCT item_id) AS games FROM clean_reviews GROUP BY user_id)
QUALIFY rank <= 10
