-- Each message with its identifiers (named), and each identifier with its person (persons).
WITH RECURSIVE named AS (
    SELECT *, [id FOR id IN ['anon:' || anonymous_id, 'email:' || lower(email), 'user:' || user_id]
               IF id NOT IN ('anon:', 'email:', 'user:')] AS ids
    FROM messages
), links AS MATERIALIZED (
    SELECT DISTINCT a, unnest(ids) AS b FROM (SELECT DISTINCT unnest(ids) AS a, ids FROM named)
), reached(origin, identifier) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = identifier WHERE b > origin
), persons AS (
    SELECT identifier, min(origin) AS person_id FROM reached GROUP BY identifier
)
