SELECT item_id, count(*) AS reviews, count(*) FILTER (WHERE recommend) AS recommended
FROM extract_reviews WHERE item_id IS NOT NULL GROUP BY item_id
