WITH corners AS (
  SELECT border_id, cc, ring, unnest(range(1, len(ring) + 1)) AS i
  FROM country_borders
), edges AS (
  SELECT border_id, cc, ring[i].lon AS x1, ring[i].lat AS y1,
         ring[i % len(ring) + 1].lon AS x2, ring[i % len(ring) + 1].lat AS y2
  FROM corners
), points AS (
  SELECT DISTINCT latitude, longitude FROM gold_events
  WHERE NOT isnan(latitude) AND NOT isnan(longitude)
), inside AS (
  SELECT latitude, longitude, border_id, cc
  FROM points JOIN edges
    ON (y1 > latitude) <> (y2 > latitude)
   AND longitude < x1 + (latitude - y1) * (x2 - x1) / (y2 - y1)
  GROUP BY ALL HAVING count(*) % 2 = 1
), chosen AS (
  SELECT latitude, longitude, min(border_id) AS border_id, arg_min(cc, border_id) AS border_code
  FROM inside GROUP BY ALL
)
SELECT g.id, g.latitude, g.longitude, g.country_code AS stored_code, c.border_id, c.border_code
FROM gold_events g LEFT JOIN chosen c ON g.latitude = c.latitude AND g.longitude = c.longitude
