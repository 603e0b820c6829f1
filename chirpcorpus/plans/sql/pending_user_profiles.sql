-- Known users with no stored timeline row, with their stored status count.
SELECT p.user_id,
       p.screen_name,
       CASE WHEN json_valid(p.payload)
            THEN TRY_CAST(json_extract_string(p.payload, '$.statuses_count') AS BIGINT) END AS statuses_count
FROM known_profiles p
WHERE NOT EXISTS (SELECT 1 FROM stored_timelines t WHERE t.user_id = p.user_id)
