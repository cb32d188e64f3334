SELECT 'avg_playtime' AS "column", CAST(b AS INTEGER) AS bin, lo0 + (b - 1) * w AS lo, lo0 + b * w AS hi,
       (SELECT count(*) FROM 
(SELECT item_id, avg_playtime,
        CASE WHEN avg_playtime > 0 THEN ln(avg_playtime) END AS log_avg_playtime,
        CASE WHEN avg_playtime > 0 AND avg_playtime < 2000 THEN ln(avg_playtime) END AS log_avg_trimmed
 FROM (SELECT item_id, avg(playtime) AS avg_playtime FROM clean_playtime GROUP BY item_id)) v
        WHERE v.avg_playtime IS NOT NULL
          AND (v.avg_playtime >= lo0 + (b - 1) * w OR b = 1) AND (v.avg_playtime < lo0 + b * w OR b = 10)) AS n
FROM (SELECT lo0, (hi10 - lo0) / 10 AS w FROM (
        SELECT CASE WHEN min(avg_playtime) = max(avg_playtime) THEN min(avg_playtime) - 0.5 ELSE min(avg_playtime) END AS lo0,
               CASE WHEN min(avg_playtime) = max(avg_playtime) THEN max(avg_playtime) + 0.5 ELSE max(avg_playtime) END AS hi10
        FROM 
(SELECT item_id, avg_playtime,
        CASE WHEN avg_playtime > 0 THEN ln(avg_playtime) END AS log_avg_playtime,
        CASE WHEN avg_playtime > 0 AND avg_playtime < 2000 THEN ln(avg_playtime) END AS log_avg_trimmed
 FROM (SELECT item_id, avg(playtime) AS avg_playtime FROM clean_playtime GROUP BY item_id)) WHERE avg_playtime IS NOT NULL)),
     range(1, 11) r(b)
UNION ALL

SELECT 'log_avg_playtime' AS "column", CAST(b AS INTEGER) AS bin, lo0 + (b - 1) * w AS lo, lo0 + b * w AS hi,
       (SELECT count(*) FROM 
(SELECT item_id, avg_playtime,
        CASE WHEN avg_playtime > 0 THEN ln(avg_playtime) END AS log_avg_playtime,
        CASE WHEN avg_playtime > 0 AND avg_playtime < 2000 THEN ln(avg_playtime) END AS log_avg_trimmed
 FROM (SELECT item_id, avg(playtime) AS avg_playtime FROM clean_playtime GROUP BY item_id)) v
        WHERE v.log_avg_playtime IS NOT NULL
          AND (v.log_avg_playtime >= lo0 + (b - 1) * w OR b = 1) AND (v.log_avg_playtime < lo0 + b * w OR b = 10)) AS n
FROM (SELECT lo0, (hi10 - lo0) / 10 AS w FROM (
        SELECT CASE WHEN min(log_avg_playtime) = max(log_avg_playtime) THEN min(log_avg_playtime) - 0.5 ELSE min(log_avg_playtime) END AS lo0,
               CASE WHEN min(log_avg_playtime) = max(log_avg_playtime) THEN max(log_avg_playtime) + 0.5 ELSE max(log_avg_playtime) END AS hi10
        FROM 
(SELECT item_id, avg_playtime,
        CASE WHEN avg_playtime > 0 THEN ln(avg_playtime) END AS log_avg_playtime,
        CASE WHEN avg_playtime > 0 AND avg_playtime < 2000 THEN ln(avg_playtime) END AS log_avg_trimmed
 FROM (SELECT item_id, avg(playtime) AS avg_playtime FROM clean_playtime GROUP BY item_id)) WHERE log_avg_playtime IS NOT NULL)),
     range(1, 11) r(b)
UNION ALL

SELECT 'log_avg_trimmed' AS "column", CAST(b AS INTEGER) AS bin, lo0 + (b - 1) * w AS lo, lo0 + b * w AS hi,
       (SELECT count(*) FROM 
(SELECT item_id, avg_playtime,
        CASE WHEN avg_playtime > 0 THEN ln(avg_playtime) END AS log_avg_playtime,
        CASE WHEN avg_playtime > 0 AND avg_playtime < 2000 THEN ln(avg_playtime) END AS log_avg_trimmed
 FROM (SELECT item_id, avg(playtime) AS avg_playtime FROM clean_playtime GROUP BY item_id)) v
        WHERE v.log_avg_trimmed IS NOT NULL
          AND (v.log_avg_trimmed >= lo0 + (b - 1) * w OR b = 1) AND (v.log_avg_trimmed < lo0 + b * w OR b = 10)) AS n
FROM (SELECT lo0, (hi10 - lo0) / 10 AS w FROM (
        SELECT CASE WHEN min(log_avg_trimmed) = max(log_avg_trimmed) THEN min(log_avg_trimmed) - 0.5 ELSE min(log_avg_trimmed) END AS lo0,
               CASE WHEN min(log_avg_trimmed) = max(log_avg_trimmed) THEN max(log_avg_trimmed) + 0.5 ELSE max(log_avg_trimmed) END AS hi10
        FROM 
(SELECT item_id, avg_playtime,
        CASE WHEN avg_playtime > 0 THEN ln(avg_playtime) END AS log_avg_playtime,
        CASE WHEN avg_playtime > 0 AND avg_playtime < 2000 THEN ln(avg_playtime) END AS log_avg_trimmed
 FROM (SELECT item_id, avg(playtime) AS avg_playtime FROM clean_playtime GROUP BY item_id)) WHERE log_avg_trimmed IS NOT NULL)),
     range(1, 11) r(b)
