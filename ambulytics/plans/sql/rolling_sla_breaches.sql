-- Daily breaches per hospital name with the mean over the current and six previous observed days.
, daily AS (
  SELECT full_date, hospital_name, count(*) FILTER (WHERE is_breach_sla) AS daily_breach_count
  FROM star GROUP BY full_date, hospital_name
)
SELECT full_date, hospital_name, CAST(daily_breach_count AS BIGINT) AS daily_breach_count,
       avg(daily_breach_count) OVER (PARTITION BY hospital_name ORDER BY full_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_avg_breach
FROM daily ORDER BY full_date, hospital_name
