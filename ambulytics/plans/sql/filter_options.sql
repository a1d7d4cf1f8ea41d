-- Filter choices: distinct non-null hospital names and incident types.
SELECT DISTINCT 'hospital_name' AS field, hospital_name AS value FROM star WHERE hospital_name IS NOT NULL
UNION SELECT DISTINCT 'incident_type', incident_type FROM star WHERE incident_type IS NOT NULL
ORDER BY field, value
