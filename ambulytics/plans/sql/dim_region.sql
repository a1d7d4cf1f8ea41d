-- Distinct region texts keyed in code-point order.
SELECT CAST(row_number() OVER (ORDER BY region) AS INTEGER) AS region_key, region AS region_name
FROM (SELECT DISTINCT region FROM hospitals WHERE region IS NOT NULL)
