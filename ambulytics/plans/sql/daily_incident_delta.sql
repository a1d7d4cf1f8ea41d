-- Daily count per hospital name, the previous observed date's count and the change.
, daily AS (SELECT hospital_name, full_date, count(*) AS incident_count FROM star GROUP BY hospital_name, full_date),
lagged AS (SELECT *, lag(incident_count) OVER (PARTITION BY hospital_name ORDER BY full_date) AS prev FROM daily)
SELECT full_date, hospital_name, CAST(incident_count AS BIGINT) AS incident_count, CAST(prev AS BIGINT) AS prev_day_incident_count,
       CAST(incident_count - coalesce(prev, 0) AS BIGINT) AS delta_vs_prev_day
FROM lagged ORDER BY hospital_name, full_date
