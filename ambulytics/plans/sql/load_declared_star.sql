-- Rows offered to, taken by and kept out of each declared table.
, hospitals_ok AS (
  SELECT *, coalesce(length(hospital_id) <= 10, true) AND coalesce(length(hospital_name) <= 150, true) AND coalesce(length(city) <= 100, true)
    AND coalesce(length(state) <= 50, true) AND coalesce(length(region) <= 50, true) AS ok
  FROM hospitals
), tables AS (
  SELECT 'dim_date' AS table_name, count(DISTINCT full_date) AS offered_rows, count(DISTINCT full_date) AS loaded_rows FROM valid
  UNION ALL SELECT 'dim_shift', 3, 3
  UNION ALL SELECT 'dim_hospital', count(*), count(*) FILTER (WHERE ok) FROM hospitals_ok
  UNION ALL SELECT 'dim_incident_type', count(*), count(*) FILTER (WHERE length(incident_type) <= 100) FROM (SELECT DISTINCT incident_type FROM valid)
  UNION ALL SELECT 'fact_emergency_response', count(*), count(*) FILTER (WHERE h.ok AND length(v.incident_type) <= 100)
    FROM valid v LEFT JOIN hospitals_ok h ON h.hospital_id = v.hospital_id
)
SELECT table_name, offered_rows, loaded_rows, offered_rows - loaded_rows AS rejected_rows FROM tables
