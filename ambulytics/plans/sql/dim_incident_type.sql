-- Incident type dimension: exact texts keyed in code-point order, truncated median severity.
SELECT CAST(row_number() OVER (ORDER BY incident_type) AS INTEGER) AS incident_type_key, incident_type,
       CAST(trunc(median(severity)) AS INTEGER) AS severity_default
FROM valid GROUP BY incident_type
