-- Usable events of each incident in order of time, then id.
WITH parsed AS (
  SELECT DISTINCT event_id, incident_id, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS p FROM incident_events
), typed AS (
  SELECT event_id, incident_id, p->>'$."type"' AS event_type,
         CASE WHEN regexp_full_match(p->>'$."at"', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(p->>'$."at"', '%Y-%m-%dT%H:%M:%S') END AS event_at
  FROM parsed
  WHERE incident_id IS NOT NULL AND json_type(p) = 'OBJECT' AND len(json_keys(p)) = len(list_distinct(json_keys(p)))
    AND json_type(p, '$."type"') = 'VARCHAR' AND json_type(p, '$."at"') = 'VARCHAR'
)
SELECT event_id, incident_id, event_type, event_at, row_number() OVER w AS step_number, lag(event_type) OVER w AS previous_type,
       date_diff('second', lag(event_at) OVER w, event_at) AS seconds_since_previous
FROM typed WHERE event_at IS NOT NULL WINDOW w AS (PARTITION BY incident_id ORDER BY event_at, event_id)
