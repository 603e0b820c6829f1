-- Users known, pending and filled by a backfill, and the archive rows of pending
-- users that it saved or skipped.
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
),
saved AS (SELECT user_id FROM ranked WHERE rn = 1)
SELECT (SELECT count(*) FROM known_profiles) AS known_users,
       (SELECT count(*) FROM pending) AS pending_users,
       (SELECT count(DISTINCT user_id) FROM saved) AS filled_users,
       (SELECT count(*) FROM saved) AS saved_statuses,
       (SELECT count(*) FROM parsed) - (SELECT count(*) FROM saved) AS skipped_rows
