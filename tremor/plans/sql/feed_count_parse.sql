WITH c AS (
    SELECT run_id, starttime, endtime, requested_at, reply_id,
           CASE WHEN (status = 200 AND regexp_full_match(trim(body, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')) THEN CAST(trim(body, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS n
    FROM feed_replies WHERE kind = 'count'
), w AS (
    SELECT run_id, starttime, endtime,
           arg_max(n, (requested_at, reply_id)) FILTER (WHERE n IS NOT NULL) AS n
    FROM c GROUP BY run_id, starttime, endtime
)
SELECT run_id, CAST(starttime AS DATE) AS day, CAST(endtime AS DATE) AS end_day, n, n IS NOT NULL AS ok FROM w
