-- The analyst's cost: rounded to the nearest hundred, halves away from zero, per numbered fact row.
, keyed AS (
  SELECT row_number() OVER (ORDER BY ev_ts NULLS FIRST, incident_id NULLS FIRST, hospital_id NULLS FIRST, incident_type NULLS FIRST,
           severity NULLS FIRST, patient_count NULLS FIRST, response_start_ts NULLS FIRST, response_end_ts NULLS FIRST,
           triage_minutes NULLS FIRST, ambulance_eta_minutes NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
           cost_usd NULLS FIRST, metadata_json NULLS FIRST) AS response_key, *
  FROM valid
)
SELECT CAST(response_key AS BIGINT) AS response_key, incident_id,
       CAST(round(CAST(cost_usd AS DECIMAL(13,2)), -2) AS DECIMAL(13,2)) AS cost_usd
FROM keyed
