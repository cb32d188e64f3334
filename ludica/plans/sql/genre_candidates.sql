WITH target AS (SELECT genres FROM item_features ORDER BY item_id LIMIT 1)
SELECT f.item_id, unnest(f.genres) AS genre, f.sentiment, f.playtime
FROM item_features f WHERE len(list_intersect(f.genres, (SELECT genres FROM target))) > 0
