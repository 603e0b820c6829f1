-- Statuses a backfill saves per pending user (known users without a stored
-- timeline): archived statuses of that user, not stored yet, first fetch of
-- each id only; users who get nothing report zero.
WITH pending AS (
    SELECT DISTINCT p.user_id
    FROM known_profiles p
    WHERE NOT EXISTS (SELECT 1 FROM stored_timelines t WHERE t.user_id = p.user_id)
),
parsed AS (
    SELECT seq, user_id, CASE WHEN json_valid(value) THEN value END AS v
    FROM archive_statuses
    WHERE user_id IN (SELECT user_id FROM pending)
),
candidates AS (
    SELECT seq, user_id, json_extract_string(v, '$.id_str') AS post_id
    FROM parsed
    WHERE v IS NOT NULL AND json_type(v) = 'OBJECT'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY seq) AS rn
    FROM candidates
    WHERE post_id IS NOT NULL
      AND post_id NOT IN (SELECT post_id FROM stored_timelines)
)
SELECT p.user_id, count(r.post_id) AS saved_count
FROM pending p
LEFT JOIN ranked r ON r.user_id = p.user_id AND r.rn = 1
GROUP BY p.user_id
