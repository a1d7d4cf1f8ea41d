-- The executive's incidents and summed rounded costs per hospital whose state is exactly 'CA'.
SELECT v.hospital_id, count(*) AS incidents,
       CAST(sum(CAST(round(CAST(v.cost_usd AS DECIMAL(13,2)), -2) AS DECIMAL(13,2))) AS DECIMAL(23,2)) AS total_cost_usd
FROM valid v JOIN hospitals h ON h.hospital_id = v.hospital_id
WHERE h.state = 'CA'
GROUP BY v.hospital_id
