-- The hospital hierarchy followed back from the normalized keys: the hospital's own location.
SELECT CAST(row_number() OVER (ORDER BY hospital_id) AS INTEGER) AS hospital_key, hospital_id,
       CASE WHEN city IS NOT NULL AND state IS NOT NULL THEN city END AS city,
       CASE WHEN city IS NOT NULL AND state IS NOT NULL THEN state END AS state,
       CASE WHEN city IS NOT NULL AND state IS NOT NULL THEN
         (SELECT min(h2.region) FROM hospitals h2 WHERE h2.state = hospitals.state) END AS region
FROM hospitals
