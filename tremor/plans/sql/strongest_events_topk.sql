WITH per_id AS (
    SELECT country_code, id, max(mag) AS mag FROM gold_events
    WHERE id IS NOT NULL AND mag IS NOT NULL GROUP BY country_code, id
)
SELECT country_code, CAST(rank AS INTEGER) AS rank, id, mag FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY mag DESC, id ASC) AS rank FROM per_id
) WHERE rank <= 5
