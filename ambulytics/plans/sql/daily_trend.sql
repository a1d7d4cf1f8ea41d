-- Daily incidents, mean response and mean triage over all star rows.
SELECT full_date, CAST(count(incident_type) AS BIGINT) AS incident_count, avg(response_duration_minutes) AS avg_response,
       avg(triage_minutes) AS avg_triage
FROM star GROUP BY full_date ORDER BY full_date
