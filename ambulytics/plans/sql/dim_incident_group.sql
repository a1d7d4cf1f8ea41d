-- Distinct group names of the type-to-group mapping, keyed in code-point order.
SELECT CAST(row_number() OVER (ORDER BY incident_group_name) AS INTEGER) AS incident_group_key, incident_group_name
FROM (SELECT DISTINCT incident_group_name FROM incident_groups WHERE incident_group_name IS NOT NULL)
