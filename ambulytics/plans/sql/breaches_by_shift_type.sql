-- Breach counts and rates by hospital name, shift and incident type.
SELECT hospital_name, shift_name, incident_type, CAST(count(*) AS BIGINT) AS incident_count,
       CAST(count(*) FILTER (WHERE is_breach_sla) AS BIGINT) AS sla_breach_count,
       CAST((20000 * count(*) FILTER (WHERE is_breach_sla) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 AS sla_breach_rate
FROM star GROUP BY hospital_name, shift_name, incident_type
