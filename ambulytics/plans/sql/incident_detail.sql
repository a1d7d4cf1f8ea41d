-- Denormalized star rows behind the dashboard.
SELECT full_date, hospital_name, city, incident_type, severity, patient_count, triage_minutes,
       response_duration_minutes, cost_usd, is_breach_sla
FROM star
