-- The numbered star fact with its incident time, audit time and month.
, types AS (SELECT row_number() OVER (ORDER BY incident_type) AS incident_type_key, incident_type FROM (SELECT DISTINCT incident_type FROM valid)),
keyed AS (
  SELECT row_number() OVER (ORDER BY ev_ts NULLS FIRST, incident_id NULLS FIRST, hospital_id NULLS FIRST, incident_type NULLS FIRST,
           severity NULLS FIRST, patient_count NULLS FIRST, response_start_ts NULLS FIRST, response_end_ts NULLS FIRST,
           triage_minutes NULLS FIRST, ambulance_eta_minutes NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
           cost_usd NULLS FIRST, metadata_json NULLS FIRST) AS response_key, *
  FROM valid
), monthly AS (
SELECT CAST(k.response_key AS BIGINT) AS response_key, k.incident_id, k.ev_ts AS incident_ts,
       CAST(year(k.ev_ts) * 10000 + month(k.ev_ts) * 100 + day(k.ev_ts) AS INTEGER) AS date_key,
       CAST(h.hospital_key AS INTEGER) AS hospital_key, CAST(t.incident_type_key AS INTEGER) AS incident_type_key,
       CASE WHEN hour(k.ev_ts) <= 7 THEN 1 WHEN hour(k.ev_ts) <= 15 THEN 2 ELSE 3 END AS shift_key,
       k.severity, k.patient_count, k.triage_minutes, k.ambulance_eta_minutes, k.response_duration_minutes,
       k.cost_usd, k.is_breach_sla, TIMESTAMP '2026-07-01 00:00:00' AS created_at,
       CAST(year(k.ev_ts) * 100 + month(k.ev_ts) AS INTEGER) AS incident_month
FROM keyed k LEFT JOIN hosp h ON h.hospital_id = k.hospital_id JOIN types t ON t.incident_type = k.incident_type
)
