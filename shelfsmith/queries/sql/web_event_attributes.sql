WITH parsed AS (
    SELECT event_type, ts, TRY_CAST(props AS JSON) AS json, count(*) OVER (PARTITION BY event_type) AS type_count
    FROM events
), members AS (
    SELECT *, unnest(json_keys(json)) AS attribute
    FROM parsed
    WHERE list_unique(json_keys(json)) = len(json_keys(json))
), kinds AS (
    SELECT *,
           CASE json_type(json, attribute)
               WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'flag' WHEN 'ARRAY' THEN 'list'
               WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' WHEN 'DOUBLE' THEN 'number'
               ELSE if(TRY_CAST(json ->> attribute AS BIGINT) IS NULL, 'number', 'integer')
           END AS kind
    FROM members
)
SELECT event_type, attribute, kind, count(*) AS event_count, min(ts) AS first_seen, max(ts) AS last_seen,
       event_count / type_count AS share, attribute = 'k' AS is_declared
FROM kinds
GROUP BY event_type, attribute, kind, type_count
