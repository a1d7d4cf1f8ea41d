-- Rows each role's published view returns under the default grants.
SELECT 'ER_ADMIN' AS role, 'core_fact' AS table_name, false AS cost_masked, (SELECT count(*) FROM valid) AS rows_visible
UNION ALL SELECT 'ER_ADMIN', 'core_hospital', false, (SELECT count(*) FROM hospitals)
UNION ALL SELECT 'ER_ANALYST', 'core_fact', true, (SELECT count(*) FROM valid)
UNION ALL SELECT 'ER_ANALYST', 'core_hospital', false, (SELECT count(*) FROM hospitals)
