-- Slowest mean triage types per hospital name, dense ranks 1..3.
, per_type AS (
  SELECT hospital_name, incident_type, avg(triage_minutes) AS avg_triage_minutes, count(*) AS incident_count
  FROM star GROUP BY hospital_name, incident_type
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY hospital_name ORDER BY avg_triage_minutes DESC NULLS LAST) AS triage_rank
  FROM per_type
)
SELECT hospital_name, incident_type, avg_triage_minutes, CAST(incident_count AS BIGINT) AS incident_count,
       CAST(triage_rank AS INTEGER) AS triage_rank
FROM ranked WHERE triage_rank <= 3 ORDER BY hospital_name, triage_rank
