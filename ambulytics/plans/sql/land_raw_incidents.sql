-- Every incidents row typed; metadata is the raw text where usable, equal to the job's value once parsed.
SELECT incident_id, ev_ts AS incident_ts, hospital_id, incident_type, severity, patient_count,
       start_ts AS response_start_ts, end_ts AS response_end_ts, triage_minutes, ambulance_eta_minutes,
       city, state, cost_usd, CASE WHEN meta_ok THEN metadata_json END AS metadata,
       TIMESTAMP '2026-07-01 00:00:00' AS ingestion_ts
FROM parsed
