WITH parsed AS (
    SELECT *, TRY_CAST(coalesce(props, '{}') AS JSON) AS json,
           if(json_type(json) = 'OBJECT' AND list_unique(json_keys(json)) = len(json_keys(json)), json, NULL) AS object
    FROM events
)
SELECT event_id, ts, user_id, event_type, value,
       if(json_type(object, 'k') IN ('BIGINT', 'UBIGINT'), TRY_CAST(object ->> 'k' AS BIGINT), NULL) AS k,
       if(object IS NULL, NULL, nullif(json_merge_patch(object, '{"k": null}')::VARCHAR, '{}')) AS other_attributes,
       CASE WHEN json_type(json) <> 'OBJECT' THEN 'not_an_object'
            WHEN object IS NULL THEN 'malformed'
            WHEN coalesce(json_type(object, 'k'), 'NULL') = 'NULL' THEN 'missing_k'
            WHEN k IS NULL THEN 'invalid_k'
       END AS problem
FROM parsed
