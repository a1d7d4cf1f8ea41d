-- Distinct (city, state) pairs keyed by city then state, each with its state's key.
WITH states AS (
  SELECT row_number() OVER (ORDER BY state) AS state_key, state FROM (SELECT DISTINCT state FROM hospitals WHERE state IS NOT NULL)
), pairs AS (
  SELECT DISTINCT city, state FROM hospitals WHERE city IS NOT NULL AND state IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY p.city, p.state) AS INTEGER) AS city_key, p.city AS city_name, CAST(s.state_key AS INTEGER) AS state_key
FROM pairs p JOIN states s ON s.state = p.state
