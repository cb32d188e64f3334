SELECT user_id, timezone('UTC', crawled_at) AS crawled_at, items_count, CAST(len(items) AS INTEGER) AS n_items,
       CAST(items_count - len(items) AS INTEGER) AS diff
FROM user_libraries WHERE items_count IS DISTINCT FROM len(items)
