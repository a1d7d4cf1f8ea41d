-- Incident types with the key of the group their exact text maps to.
, groups AS (
  SELECT row_number() OVER (ORDER BY incident_group_name) AS incident_group_key, incident_group_name
  FROM (SELECT DISTINCT incident_group_name FROM incident_groups WHERE incident_group_name IS NOT NULL)
), types AS (
  SELECT row_number() OVER (ORDER BY incident_type) AS incident_type_key, incident_type,
         CAST(trunc(median(severity)) AS INTEGER) AS severity_default
  FROM valid GROUP BY incident_type
)
SELECT CAST(t.incident_type_key AS INTEGER) AS incident_type_key, t.incident_type, CAST(g.incident_group_key AS INTEGER) AS incident_group_key, t.severity_default
FROM types t LEFT JOIN incident_groups m ON m.incident_type = t.incident_type
LEFT JOIN groups g ON g.incident_group_name = m.incident_group_name
