-- Valid incidents and star rows, in DuckDB SQL, over the raw feeds as views.
-- Shared opening of the reference queries that read the star.
WITH parsed AS (
  SELECT i.*,
    CASE WHEN regexp_full_match(incident_ts, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(incident_ts, '%Y-%m-%d %H:%M:%S') END AS ev_ts,
    CASE WHEN regexp_full_match(response_start_ts, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(response_start_ts, '%Y-%m-%d %H:%M:%S') END AS start_ts,
    CASE WHEN regexp_full_match(response_end_ts, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(response_end_ts, '%Y-%m-%d %H:%M:%S') END AS end_ts,
    CASE WHEN metadata_json IS NULL THEN false
         WHEN NOT json_valid(metadata_json) THEN false
         WHEN json_type(metadata_json) = 'OBJECT'
           THEN len(json_keys(metadata_json)) = len(list_distinct(json_keys(metadata_json)))
         ELSE true END AS meta_ok
  FROM incidents i
),
valid AS (
  SELECT *,
    CAST(trunc((epoch(end_ts) - epoch(start_ts)) / 60) AS INTEGER) AS response_duration_minutes,
    CAST(trunc((epoch(end_ts) - epoch(start_ts)) / 60) AS INTEGER) > 40 AS is_breach_sla,
    CAST(ev_ts AS DATE) AS full_date
  FROM parsed
  WHERE ev_ts IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
    AND meta_ok AND incident_type IS NOT NULL
),
hosp AS (
  SELECT row_number() OVER (ORDER BY hospital_id) AS hospital_key, * FROM hospitals
),
star AS (
  SELECT v.full_date, h.hospital_name, h.city, v.incident_type, v.severity, v.patient_count,
         v.triage_minutes, v.response_duration_minutes, v.cost_usd, v.is_breach_sla,
         CASE WHEN hour(v.ev_ts) <= 7 THEN 'Night' WHEN hour(v.ev_ts) <= 15 THEN 'Day' ELSE 'Evening' END AS shift_name
  FROM valid v JOIN hosp h ON h.hospital_id = v.hospital_id
)
