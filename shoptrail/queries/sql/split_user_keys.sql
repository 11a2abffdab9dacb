SELECT user_id, count(*) AS key_count, sum(n)::BIGINT AS row_count,
       first(user_key ORDER BY n DESC, user_key) AS main_key, max(n) / sum(n) AS main_share
FROM (
    SELECT user_id, user_key, count(*) AS n
    FROM messages
    WHERE source != 'identifies' AND user_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY user_id
HAVING key_count > 1
