-- Exact interpolated P50 and P90, and the mean, of response minutes per type over all valid rows.
SELECT incident_type,
       quantile_cont(response_duration_minutes, 0.5) AS p50_response_min,
       quantile_cont(response_duration_minutes, 0.9) AS p90_response_min,
       avg(response_duration_minutes) AS avg_response_min
FROM valid GROUP BY incident_type ORDER BY p90_response_min DESC
