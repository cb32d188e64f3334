SELECT recommend, count(*) AS reviews, count(minutes) AS with_play, avg(minutes) AS avg_minutes,
       quantile_cont(minutes, 0.5) AS median_minutes
FROM (SELECT r.recommend, m.minutes FROM clean_reviews r
      LEFT JOIN (SELECT user_id, item_id, max(playtime) AS minutes FROM clean_playtime GROUP BY 1, 2) m
      USING (user_id, item_id))
GROUP BY recommend
