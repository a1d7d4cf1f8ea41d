-- Daily KPIs per hospital key with breach rate (half up, 4 places) and cost rank within city.
, fact AS (
  SELECT v.*, h.hospital_key FROM valid v LEFT JOIN hosp h ON h.hospital_id = v.hospital_id
), daily AS (
  SELECT full_date AS event_date, hospital_key, count(incident_id) AS n,
         avg(response_duration_minutes) AS avg_response_duration_min, avg(triage_minutes) AS avg_triage_minutes,
         count(*) FILTER (WHERE is_breach_sla) AS b, sum(cost_usd) AS total_cost_usd
  FROM fact GROUP BY full_date, hospital_key
), named AS (
  SELECT d.*, h.hospital_name, h.city FROM daily d LEFT JOIN hosp h ON h.hospital_key = d.hospital_key
)
SELECT CAST(hospital_key AS INTEGER) AS hospital_key, event_date, CAST(n AS BIGINT) AS incident_count,
       avg_response_duration_min, avg_triage_minutes, CAST(b AS BIGINT) AS sla_breach_count,
       CAST(total_cost_usd AS DECIMAL(22,2)) AS total_cost_usd, hospital_name, city,
       CASE WHEN n > 0 THEN CAST((20000 * b + n) // (2 * n) AS DOUBLE) / 10000 END AS sla_breach_rate,
       CAST(dense_rank() OVER (PARTITION BY city ORDER BY total_cost_usd DESC NULLS LAST) AS INTEGER) AS cost_rank_in_city
FROM named
