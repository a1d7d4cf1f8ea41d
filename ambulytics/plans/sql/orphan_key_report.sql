-- Child values that point at no parent row, with the child rows holding them.
SELECT 'incidents.hospital_id' AS child, 'hospitals.hospital_id' AS parent, hospital_id AS key_value, count(*) AS child_rows
FROM incidents WHERE hospital_id IS NOT NULL AND hospital_id NOT IN (SELECT hospital_id FROM hospitals WHERE hospital_id IS NOT NULL)
GROUP BY hospital_id
UNION ALL
SELECT 'staff.hospital_id', 'hospitals.hospital_id', hospital_id, count(*)
FROM staff WHERE hospital_id IS NOT NULL AND hospital_id NOT IN (SELECT hospital_id FROM hospitals WHERE hospital_id IS NOT NULL)
GROUP BY hospital_id
UNION ALL
SELECT 'incident_events.incident_id', 'incidents.incident_id', CAST(incident_id AS VARCHAR), count(*)
FROM incident_events WHERE incident_id IS NOT NULL AND incident_id NOT IN (SELECT incident_id FROM incidents WHERE incident_id IS NOT NULL)
GROUP BY incident_id
