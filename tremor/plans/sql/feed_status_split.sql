WITH r AS (
    SELECT *, coalesce(CASE WHEN kind = 'count' THEN (status = 200 AND regexp_full_match(trim(body, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')) WHEN kind = 'query' THEN (status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.features') = 'ARRAY', false) ELSE false END) ELSE false END, false) AS ok FROM feed_replies
)
SELECT kind, run_id, starttime, endtime, count(*) AS attempts,
       arg_max(status, (requested_at, reply_id)) AS last_status,
       max(requested_at) AS last_requested_at
FROM r GROUP BY kind, run_id, starttime, endtime HAVING NOT bool_or(ok)
