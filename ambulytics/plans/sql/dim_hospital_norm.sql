-- Hospitals with their location replaced by the key of their (city, state) pair.
WITH pairs AS (
  SELECT row_number() OVER (ORDER BY city, state) AS city_key, city, state
  FROM (SELECT DISTINCT city, state FROM hospitals WHERE city IS NOT NULL AND state IS NOT NULL)
)
SELECT CAST(row_number() OVER (ORDER BY h.hospital_id) AS INTEGER) AS hospital_key, h.hospital_id, h.hospital_name,
       CAST(p.city_key AS INTEGER) AS city_key, h.beds, h.trauma_level
FROM hospitals h LEFT JOIN pairs p ON p.city = h.city AND p.state = h.state
