-- include: user_stats
ORDER BY user_key
LIMIT 10
