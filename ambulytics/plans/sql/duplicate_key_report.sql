-- Key values held by more than one row where a feed's key should be unique.
SELECT 'incidents' AS table_name, 'incident_id' AS key_column, CAST(incident_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM incidents WHERE incident_id IS NOT NULL GROUP BY incident_id HAVING count(*) > 1
UNION ALL SELECT 'hospitals', 'hospital_id', hospital_id, count(*) FROM hospitals WHERE hospital_id IS NOT NULL GROUP BY hospital_id HAVING count(*) > 1
UNION ALL SELECT 'staff', 'staff_id', staff_id, count(*) FROM staff WHERE staff_id IS NOT NULL GROUP BY staff_id HAVING count(*) > 1
UNION ALL SELECT 'incident_events', 'event_id', event_id, count(*) FROM incident_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL SELECT 'incident_groups', 'incident_type', incident_type, count(*) FROM incident_groups WHERE incident_type IS NOT NULL GROUP BY incident_type HAVING count(*) > 1
