-- The natural-key core fact; metadata is the raw text, equal to the job's value once parsed.
, keyed AS (
  SELECT row_number() OVER (ORDER BY ev_ts NULLS FIRST, incident_id NULLS FIRST, hospital_id NULLS FIRST, incident_type NULLS FIRST,
           severity NULLS FIRST, patient_count NULLS FIRST, response_start_ts NULLS FIRST, response_end_ts NULLS FIRST,
           triage_minutes NULLS FIRST, ambulance_eta_minutes NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
           cost_usd NULLS FIRST, metadata_json NULLS FIRST) AS response_key, *
  FROM valid
)
SELECT CAST(response_key AS BIGINT) AS response_key, incident_id, ev_ts AS incident_ts, hospital_id, incident_type,
       severity, patient_count, triage_minutes, ambulance_eta_minutes, response_duration_minutes, cost_usd,
       is_breach_sla AS sla_breach_flag, full_date AS event_date, metadata_json AS metadata,
       TIMESTAMP '2026-07-01 00:00:00' AS load_ts
FROM keyed
