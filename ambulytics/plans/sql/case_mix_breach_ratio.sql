, known AS (
  SELECT h.hospital_key, h.hospital_id, h.hospital_name, is_breach_sla,
         avg(CAST(is_breach_sla AS INTEGER)) OVER (PARTITION BY incident_type, hour(ev_ts) // 8) AS rate
  FROM valid v JOIN hosp h ON h.hospital_id = v.hospital_id
)
SELECT hospital_key, hospital_id, hospital_name, count(*) AS incident_count, count(*) FILTER (WHERE is_breach_sla) AS sla_breach_count,
       sum(rate) AS expected_breaches, count(*) FILTER (WHERE is_breach_sla) / nullif(sum(rate), 0) AS breach_ratio
FROM known GROUP BY ALL
