WITH r AS (
    SELECT *, coalesce(CASE WHEN kind = 'count' THEN (status = 200 AND regexp_full_match(trim(body, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')) WHEN kind = 'query' THEN (status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.features') = 'ARRAY', false) ELSE false END) ELSE false END, false) AS ok FROM feed_replies
)
SELECT kind, starttime, endtime, count(*) AS attempts,
       'https://feed.example.org/fdsnws/event/1/' ||
       CASE kind WHEN 'query' THEN 'query?format=geojson&starttime=' ELSE 'count?starttime=' END ||
       starttime || '&endtime=' || endtime AS url
FROM r GROUP BY kind, starttime, endtime HAVING NOT bool_or(ok)
