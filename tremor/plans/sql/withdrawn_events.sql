WITH answers AS (
    SELECT reply_id, requested_at, starttime, endtime, json_extract(body, '$.features[*]') AS fs FROM feed_replies
    WHERE kind = 'query' AND status = 200
      AND CASE WHEN json_valid(body)
               THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.features') = 'ARRAY', false)
               ELSE false END
), seen AS (
    SELECT id, max((requested_at, reply_id)) AS seen
    FROM (SELECT requested_at, reply_id, json_extract_string(unnest(fs), '$.id') AS id FROM answers) WHERE id IS NOT NULL GROUP BY id
), stored AS (
    SELECT 'silver' AS layer, id, "time", updated FROM silver_events
    UNION ALL SELECT 'gold', id, "time", updated FROM gold_events
), judges AS (
    SELECT t."time", arg_max(a.reply_id, (a.requested_at, a.reply_id)) AS reply_id, max((a.requested_at, a.reply_id)) AS judge, max(a.requested_at) AS requested_at
    FROM (SELECT DISTINCT "time" FROM stored WHERE "time" IS NOT NULL) t
    JOIN answers a ON t."time" >= a.starttime::TIMESTAMP AT TIME ZONE 'UTC' AND t."time" < a.endtime::TIMESTAMP AT TIME ZONE 'UTC'
    GROUP BY t."time"
)
SELECT layer, s.id, s."time", updated, j.reply_id
FROM stored s JOIN judges j ON s."time" = j."time" LEFT JOIN seen ON seen.id = s.id
WHERE s.id IS NOT NULL AND j.requested_at > updated AND (seen.seen IS NULL OR seen.seen < j.judge)
