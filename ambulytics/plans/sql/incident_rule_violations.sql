-- Every incidents row and load rule it breaks (DuckDB SQL).
WITH checked AS (
  SELECT incident_id, incident_ts, response_start_ts, response_end_ts, metadata_json, incident_type,
    CASE WHEN regexp_full_match(incident_ts, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(incident_ts, '%Y-%m-%d %H:%M:%S') END IS NULL AS bad_incident_ts,
    CASE WHEN regexp_full_match(response_start_ts, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(response_start_ts, '%Y-%m-%d %H:%M:%S') END IS NULL AS bad_start,
    CASE WHEN regexp_full_match(response_end_ts, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(response_end_ts, '%Y-%m-%d %H:%M:%S') END IS NULL AS bad_end,
    CASE WHEN metadata_json IS NULL THEN true
         WHEN NOT json_valid(metadata_json) THEN true
         WHEN json_type(metadata_json) = 'OBJECT'
           THEN len(json_keys(metadata_json)) <> len(list_distinct(json_keys(metadata_json)))
         ELSE false END AS bad_meta
  FROM incidents
)
SELECT incident_id, 'incident_ts' AS rule, incident_ts AS bad_value FROM checked WHERE bad_incident_ts
UNION ALL SELECT incident_id, 'response_start_ts', response_start_ts FROM checked WHERE bad_start
UNION ALL SELECT incident_id, 'response_end_ts', response_end_ts FROM checked WHERE bad_end
UNION ALL SELECT incident_id, 'metadata_json', metadata_json FROM checked WHERE bad_meta
UNION ALL SELECT incident_id, 'incident_type', incident_type FROM checked WHERE incident_type IS NULL
