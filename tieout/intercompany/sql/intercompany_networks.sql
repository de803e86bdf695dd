WITH RECURSIVE mentions AS (
    SELECT DISTINCT ru, t1 FROM $normalize_package
), links AS (
    SELECT DISTINCT unnest([ru, t1]) AS a, unnest([t1, ru]) AS b
    FROM mentions
    WHERE ru <> t1 AND t1 IN (SELECT ru FROM mentions)
), reach AS (
    SELECT ru, ru AS other FROM mentions
    UNION
    SELECT ru, b FROM reach JOIN links ON a = other
)
SELECT ru, min(other) AS network_id, count(*) AS network_size,
       (SELECT count(*) FROM links WHERE a = ru) AS partner_count
FROM reach
GROUP BY ru
