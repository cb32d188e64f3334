SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', crawled_at)) AS window_start,
       count(*) AS records, CAST(COALESCE(sum(len(items)), 0) AS BIGINT) AS entries
FROM user_libraries GROUP BY 1
