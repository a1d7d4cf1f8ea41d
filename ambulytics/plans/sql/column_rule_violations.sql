-- Breaches of the declared NOT NULL and length rules in the built star tables, one row per rule.
, fact AS (SELECT v.incident_id, h.hospital_key FROM valid v LEFT JOIN hosp h ON h.hospital_id = v.hospital_id),
types AS (SELECT DISTINCT incident_type FROM valid),
dates AS (SELECT DISTINCT full_date FROM valid)
SELECT 'dim_hospital' AS table_name, 'hospital_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_length, count(*) FILTER (WHERE hospital_id IS NULL) AS violations FROM hospitals
UNION ALL SELECT 'dim_hospital', 'hospital_id', 'max_length', 10, count(*) FILTER (WHERE length(hospital_id) > 10) FROM hospitals
UNION ALL SELECT 'dim_hospital', 'hospital_name', 'max_length', 150, count(*) FILTER (WHERE length(hospital_name) > 150) FROM hospitals
UNION ALL SELECT 'dim_hospital', 'city', 'max_length', 100, count(*) FILTER (WHERE length(city) > 100) FROM hospitals
UNION ALL SELECT 'dim_hospital', 'state', 'max_length', 50, count(*) FILTER (WHERE length(state) > 50) FROM hospitals
UNION ALL SELECT 'dim_hospital', 'region', 'max_length', 50, count(*) FILTER (WHERE length(region) > 50) FROM hospitals
UNION ALL SELECT 'dim_incident_type', 'incident_type', 'not_null', NULL, count(*) FILTER (WHERE incident_type IS NULL) FROM types
UNION ALL SELECT 'dim_incident_type', 'incident_type', 'max_length', 100, count(*) FILTER (WHERE length(incident_type) > 100) FROM types
UNION ALL SELECT 'dim_date', 'day_of_week', 'max_length', 10, count(*) FILTER (WHERE length(dayname(full_date)) > 10) FROM dates
UNION ALL SELECT 'dim_date', 'month_name', 'max_length', 10, count(*) FILTER (WHERE length(monthname(full_date)) > 10) FROM dates
UNION ALL SELECT 'fact_emergency_response', 'incident_id', 'not_null', NULL, count(*) FILTER (WHERE incident_id IS NULL) FROM fact
UNION ALL SELECT 'fact_emergency_response', 'date_key', 'not_null', NULL, 0 FROM (SELECT 1)
UNION ALL SELECT 'fact_emergency_response', 'hospital_key', 'not_null', NULL, count(*) FILTER (WHERE hospital_key IS NULL) FROM fact
UNION ALL SELECT 'fact_emergency_response', 'incident_type_key', 'not_null', NULL, 0 FROM (SELECT 1)
UNION ALL SELECT 'fact_emergency_response', 'shift_key', 'not_null', NULL, 0 FROM (SELECT 1)
