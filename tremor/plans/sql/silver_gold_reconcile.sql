WITH s AS (SELECT id, count(*) AS n FROM silver_events WHERE id IS NOT NULL GROUP BY id),
g AS (SELECT id, count(*) AS n FROM gold_events WHERE id IS NOT NULL GROUP BY id)
SELECT id, 'silver_only' AS side, n FROM s WHERE id NOT IN (SELECT id FROM g)
UNION ALL
SELECT id, 'gold_only' AS side, n FROM g WHERE id NOT IN (SELECT id FROM s)
