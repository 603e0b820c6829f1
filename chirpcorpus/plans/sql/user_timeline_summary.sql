-- Per user of the stored timelines: rows, retweets, and the range of the
-- wall-clock creation times (offset dropped; unparseable times ignored).
WITH t AS (
    SELECT user_id,
           CASE WHEN json_valid(payload)
                THEN coalesce(json_type(json_extract(payload, '$.retweeted_status')) <> 'NULL', false)
                ELSE false END AS is_retweet,
           CASE WHEN regexp_full_match(
                    created_at,
                    '[A-Za-z]{3} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{2}[0-5][0-9] [0-9]{4}')
                THEN try_strptime(substr(created_at, 5, 15) || ' ' || substr(created_at, 27, 4), '%b %d %H:%M:%S %Y')
           END AS created
    FROM stored_timelines
)
SELECT user_id,
       count(*) AS statuses,
       count(*) FILTER (WHERE is_retweet) AS retweets,
       min(created) AS first_created,
       max(created) AS last_created
FROM t
GROUP BY user_id
