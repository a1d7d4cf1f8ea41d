SELECT full_date, hospital_name, incident_type, count(*) AS incident_count, sum(response_duration_minutes) AS response_minutes,
       count(triage_minutes) AS triage_count, sum(triage_minutes) AS triage_minutes,
       count(*) FILTER (WHERE is_breach_sla) AS sla_breach_count, sum(cost_usd) AS total_cost_usd
FROM star GROUP BY ALL
