-- Headline figures over all star rows (no filter chosen).
SELECT CAST(count(*) AS BIGINT) AS total_incidents,
       round_even(avg(response_duration_minutes), 2) AS avg_response_min,
       round_even(avg(triage_minutes), 2) AS avg_triage_min,
       round_even(avg(CAST(is_breach_sla AS INTEGER)) * 100, 2) AS sla_breach_pct
FROM star
