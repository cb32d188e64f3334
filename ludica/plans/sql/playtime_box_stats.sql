SELECT 'log_avg_playtime' AS "column", n, q1, median, q3,
       least((SELECT min(log_avg_playtime) FROM 
(SELECT item_id, avg_playtime,
        CASE WHEN avg_playtime > 0 THEN ln(avg_playtime) END AS log_avg_playtime,
        CASE WHEN avg_playtime > 0 AND avg_playtime < 2000 THEN ln(avg_playtime) END AS log_avg_trimmed
 FROM (SELECT item_id, avg(playtime) AS avg_playtime FROM clean_playtime GROUP BY item_id)) WHERE log_avg_playtime >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_lo,
       greatest((SELECT max(log_avg_playtime) FROM 
(SELECT item_id, avg_playtime,
        CASE WHEN avg_playtime > 0 THEN ln(avg_playtime) END AS log_avg_playtime,
        CASE WHEN avg_playtime > 0 AND avg_playtime < 2000 THEN ln(avg_playtime) END AS log_avg_trimmed
 FROM (SELECT item_id, avg(playtime) AS avg_playtime FROM clean_playtime GROUP BY item_id)) WHERE log_avg_playtime <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_hi,
       (SELECT count(*) FROM 
(SELECT item_id, avg_playtime,
        CASE WHEN avg_playtime > 0 THEN ln(avg_playtime) END AS log_avg_playtime,
        CASE WHEN avg_playtime > 0 AND avg_playtime < 2000 THEN ln(avg_playtime) END AS log_avg_trimmed
 FROM (SELECT item_id, avg(playtime) AS avg_playtime FROM clean_playtime GROUP BY item_id)) WHERE log_avg_playtime < q1 - 1.5 * (q3 - q1) OR log_avg_playtime > q3 + 1.5 * (q3 - q1))
         AS n_outliers
FROM (SELECT count(log_avg_playtime) AS n, quantile_cont(log_avg_playtime, 0.25) AS q1, quantile_cont(log_avg_playtime, 0.5) AS median,
             quantile_cont(log_avg_playtime, 0.75) AS q3 FROM 
(SELECT item_id, avg_playtime,
        CASE WHEN avg_playtime > 0 THEN ln(avg_playtime) END AS log_avg_playtime,
        CASE WHEN avg_playtime > 0 AND avg_playtime < 2000 THEN ln(avg_playtime) END AS log_avg_trimmed
 FROM (SELECT item_id, avg(playtime) AS avg_playtime FROM clean_playtime GROUP BY item_id)))
UNION ALL

SELECT 'log_avg_trimmed' AS "column", n, q1, median, q3,
       least((SELECT min(log_avg_trimmed) FROM 
(SELECT item_id, avg_playtime,
        CASE WHEN avg_playtime > 0 THEN ln(avg_playtime) END AS log_avg_playtime,
        CASE WHEN avg_playtime > 0 AND avg_playtime < 2000 THEN ln(avg_playtime) END AS log_avg_trimmed
 FROM (SELECT item_id, avg(playtime) AS avg_playtime FROM clean_playtime GROUP BY item_id)) WHERE log_avg_trimmed >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_lo,
       greatest((SELECT max(log_avg_trimmed) FROM 
(SELECT item_id, avg_playtime,
        CASE WHEN avg_playtime > 0 THEN ln(avg_playtime) END AS log_avg_playtime,
        CASE WHEN avg_playtime > 0 AND avg_playtime < 2000 THEN ln(avg_playtime) END AS log_avg_trimmed
 FROM (SELECT item_id, avg(playtime) AS avg_playtime FROM clean_playtime GROUP BY item_id)) WHERE log_avg_trimmed <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_hi,
       (SELECT count(*) FROM 
(SELECT item_id, avg_playtime,
        CASE WHEN avg_playtime > 0 THEN ln(avg_playtime) END AS log_avg_playtime,
        CASE WHEN avg_playtime > 0 AND avg_playtime < 2000 THEN ln(avg_playtime) END AS log_avg_trimmed
 FROM (SELECT item_id, avg(playtime) AS avg_playtime FROM clean_playtime GROUP BY item_id)) WHERE log_avg_trimmed < q1 - 1.5 * (q3 - q1) OR log_avg_trimmed > q3 + 1.5 * (q3 - q1))
         AS n_outliers
FROM (SELECT count(log_avg_trimmed) AS n, quantile_cont(log_avg_trimmed, 0.25) AS q1, quantile_cont(log_avg_trimmed, 0.5) AS median,
             quantile_cont(log_avg_trimmed, 0.75) AS q3 FROM 
(SELECT item_id, avg_playtime,
        CASE WHEN avg_playtime > 0 THEN ln(avg_playtime) END AS log_avg_playtime,
        CASE WHEN avg_playtime > 0 AND avg_playtime < 2000 THEN ln(avg_playtime) END AS log_avg_trimmed
 FROM (SELECT item_id, avg(playtime) AS avg_playtime FROM clean_playtime GROUP BY item_id)))
