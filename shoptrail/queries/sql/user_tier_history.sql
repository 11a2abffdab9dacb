WITH instants AS (
    SELECT user_id, ts, loyalty_tier
    FROM sign_ins
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND loyalty_tier IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY message_id DESC, received DESC) = 1
), changes AS (
    SELECT * FROM instants
    QUALIFY loyalty_tier IS DISTINCT FROM lag(loyalty_tier) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, (row_number() OVER account)::INTEGER AS version, loyalty_tier, ts AS valid_from,
       lead(ts) OVER account AS valid_to
FROM changes
WINDOW account AS (PARTITION BY user_id ORDER BY ts)
