SELECT user_id, item_id, count(*) AS n_rows,
       count(DISTINCT {'r': recommend, 't': review, 'y': year_review}) AS n_distinct
FROM extract_reviews GROUP BY user_id, item_id HAVING count(*) >= 2
