-- Total cost and incidents by hospital name and type, costliest first.
SELECT hospital_name, incident_type, CAST(sum(cost_usd) AS DECIMAL(22,2)) AS total_cost, CAST(count(*) AS BIGINT) AS incidents
FROM star GROUP BY hospital_name, incident_type ORDER BY total_cost DESC NULLS LAST
