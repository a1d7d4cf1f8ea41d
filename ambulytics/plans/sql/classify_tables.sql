-- Labels stored on the core tables.
SELECT 'core_fact' AS table_name, 'SENSITIVE' AS classification
UNION ALL SELECT 'core_hospital', 'INTERNAL'
