-- The last version of each incident by its place in the feed; equal rows are one version.
, placed AS (
  SELECT incident_id, incident_ts, hospital_id, incident_type, severity, patient_count, response_start_ts, response_end_ts, triage_minutes,
         ambulance_eta_minutes, city, state, cost_usd, metadata_json, min(row_number) AS place
  FROM (SELECT *, row_number() OVER () AS row_number FROM incidents) GROUP BY ALL
), versions AS (
  SELECT DISTINCT p.place, v.*
  FROM placed p JOIN valid v ON (p.incident_id, p.incident_ts, p.response_start_ts, p.response_end_ts, p.incident_type) = (v.incident_id, v.incident_ts, v.response_start_ts, v.response_end_ts, v.incident_type)
    AND (p.hospital_id, p.severity, p.patient_count, p.triage_minutes, p.ambulance_eta_minutes, p.city, p.state, p.cost_usd, p.metadata_json)
      IS NOT DISTINCT FROM (v.hospital_id, v.severity, v.patient_count, v.triage_minutes, v.ambulance_eta_minutes, v.city, v.state, v.cost_usd, v.metadata_json)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY place DESC) AS back,
         count(*) OVER (PARTITION BY incident_id) AS version_count,
         first_value(cost_usd) OVER (PARTITION BY incident_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_cost_usd
  FROM versions
)
SELECT incident_id, ev_ts AS incident_ts, hospital_id, incident_type, severity, patient_count, triage_minutes, ambulance_eta_minutes,
       response_duration_minutes, cost_usd, is_breach_sla AS sla_breach_flag, version_count, first_cost_usd
FROM ranked WHERE back = 1
