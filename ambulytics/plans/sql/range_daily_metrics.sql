-- continues: fact_by_month
SELECT date_key, hospital_key, count(*) AS incident_count, count(*) FILTER (WHERE is_breach_sla) AS sla_breach_count,
       CAST(sum(cost_usd) AS DECIMAL(22,2)) AS total_cost_usd
FROM monthly WHERE incident_ts >= TIMESTAMP '2026-02-15 00:00:00' AND incident_ts < TIMESTAMP '2026-04-01 00:00:00'
GROUP BY date_key, hospital_key
