-- Daily count, mean response, mean triage and breaches per raw hospital id over valid incidents.
SELECT full_date AS event_date, hospital_id, count(*) AS incident_count, avg(response_duration_minutes) AS avg_response_duration,
       avg(triage_minutes) AS avg_triage_minutes, count(*) FILTER (WHERE is_breach_sla) AS sla_breach_count
FROM valid GROUP BY full_date, hospital_id
