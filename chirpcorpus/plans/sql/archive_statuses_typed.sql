-- One row per distinct status id of the archive (JSON objects with an id_str),
-- fields from the lowest-seq fetch, and how often the status was fetched.
WITH parsed AS (
    SELECT seq, user_id, CASE WHEN json_valid(value) THEN value END AS v
    FROM archive_statuses
),
s AS (
    SELECT seq, user_id,
           json_extract_string(v, '$.id_str') AS post_id,
           json_extract_string(v, '$.created_at') AS created_at,
           coalesce(json_type(json_extract(v, '$.retweeted_status')) <> 'NULL', false) AS is_retweet,
           json_extract_string(v, '$.text') AS text
    FROM parsed
    WHERE v IS NOT NULL AND json_type(v) = 'OBJECT'
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY post_id ORDER BY seq) AS rn,
           count(*) OVER (PARTITION BY post_id) AS fetch_count
    FROM s
    WHERE post_id IS NOT NULL
)
SELECT post_id, user_id, seq AS first_seq, created_at, is_retweet, text, fetch_count
FROM ranked
WHERE rn = 1
