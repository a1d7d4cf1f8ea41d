-- One data-quality count per check across the raw feeds.
, rules AS (
  SELECT count(*) FILTER (WHERE ev_ts IS NULL) AS a, count(*) FILTER (WHERE start_ts IS NULL) AS b,
         count(*) FILTER (WHERE end_ts IS NULL) AS c, count(*) FILTER (WHERE NOT meta_ok) AS d,
         count(*) FILTER (WHERE incident_type IS NULL) AS e, count(*) AS n
  FROM parsed
)
SELECT 'incident_ts' AS check_name, a AS violations FROM rules
UNION ALL SELECT 'response_start_ts', b FROM rules
UNION ALL SELECT 'response_end_ts', c FROM rules
UNION ALL SELECT 'metadata_json', d FROM rules
UNION ALL SELECT 'incident_type', e FROM rules
UNION ALL SELECT 'total_incidents', n FROM rules
UNION ALL SELECT 'duplicate_incident_id', coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM incidents WHERE incident_id IS NOT NULL GROUP BY incident_id HAVING count(*) > 1)
UNION ALL SELECT 'duplicate_event_id', coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM incident_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)
UNION ALL SELECT 'orphan_incident_hospital', count(*) FROM incidents WHERE hospital_id IS NOT NULL AND hospital_id NOT IN (SELECT hospital_id FROM hospitals WHERE hospital_id IS NOT NULL)
UNION ALL SELECT 'orphan_staff_hospital', count(*) FROM staff WHERE hospital_id IS NOT NULL AND hospital_id NOT IN (SELECT hospital_id FROM hospitals WHERE hospital_id IS NOT NULL)
UNION ALL SELECT 'orphan_event_incident', count(*) FROM incident_events WHERE incident_id IS NOT NULL AND incident_id NOT IN (SELECT incident_id FROM incidents WHERE incident_id IS NOT NULL)
