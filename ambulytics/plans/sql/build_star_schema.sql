-- Row counts of a full star refresh over the feed.
SELECT (SELECT count(*) FROM valid) AS fact_rows,
       (SELECT count(DISTINCT full_date) FROM valid) AS dim_date_rows,
       (SELECT count(*) FROM hospitals) AS dim_hospital_rows,
       (SELECT count(DISTINCT incident_type) FROM valid) AS dim_incident_type_rows,
       (SELECT count(*) FROM parsed) - (SELECT count(*) FROM valid) AS rejected_rows
