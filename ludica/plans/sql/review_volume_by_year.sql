SELECT year_review, count(*) AS reviews, count(DISTINCT user_id) AS reviewers,
       count(DISTINCT item_id) AS games, count(*) FILTER (WHERE recommend) AS recommended,
       CASE WHEN count(recommend) > 0
            THEN CAST(count(*) FILTER (WHERE recommend) AS DOUBLE) / count(recommend) END AS recommend_share
FROM clean_reviews GROUP BY year_review
