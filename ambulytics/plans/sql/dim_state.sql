-- Distinct state texts keyed in code-point order, each with its region's key.
WITH regions AS (
  SELECT row_number() OVER (ORDER BY region) AS region_key, region FROM (SELECT DISTINCT region FROM hospitals WHERE region IS NOT NULL)
), states AS (
  SELECT state, min(region) AS region FROM hospitals WHERE state IS NOT NULL GROUP BY state
)
SELECT CAST(row_number() OVER (ORDER BY s.state) AS INTEGER) AS state_key, s.state AS state_code, CAST(r.region_key AS INTEGER) AS region_key
FROM states s LEFT JOIN regions r ON r.region = s.region
