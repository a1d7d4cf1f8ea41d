-- Usable events, each incident once.
WITH typed AS (
  SELECT DISTINCT * REPLACE (
    CASE WHEN regexp_full_match(incident_ts, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(incident_ts, '%Y-%m-%d %H:%M:%S') END AS incident_ts)
  FROM stream_events
)
SELECT incident_id, incident_ts, CAST(incident_ts AS DATE) AS event_date, hospital_id, incident_type, severity, patient_count,
       response_duration_minutes, triage_minutes, cost_usd, response_duration_minutes > 40 AS sla_breach_flag
FROM typed WHERE incident_ts IS NOT NULL AND incident_type IS NOT NULL
