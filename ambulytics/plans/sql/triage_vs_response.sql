-- Scatter points for every star row.
SELECT triage_minutes, response_duration_minutes, incident_type, cost_usd, hospital_name, severity FROM star
