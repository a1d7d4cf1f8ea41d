-- Total cost and incidents per hospital name over all star rows, costliest first.
SELECT hospital_name, CAST(sum(cost_usd) AS DECIMAL(22,2)) AS total_cost, CAST(count(*) AS BIGINT) AS incidents
FROM star GROUP BY hospital_name ORDER BY total_cost DESC NULLS LAST
