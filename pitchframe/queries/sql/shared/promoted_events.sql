WITH parsed AS (
    SELECT *, if(json_valid(raw_json), raw_json, '{}')::JSON AS payload FROM stored_events
)
SELECT
    * EXCLUDE (payload),
    try_cast(regexp_extract(payload ->> '$.substitution.replacement.id', '^(-?\d+)(\.0+)?$', 1) AS BIGINT)
        AS replacement_id,
    if(json_type(payload, '$.pass.type.name') = 'VARCHAR', payload ->> '$.pass.type.name', NULL) AS pass_type,
    if(json_type(payload, '$.duel.type.name') = 'VARCHAR', payload ->> '$.duel.type.name', NULL) AS duel_type,
    CASE payload ->> '$.shot.first_time' WHEN 'true' THEN true WHEN 'false' THEN false END AS shot_first_time
FROM parsed
