-- Hours starting at full quarters in which a hospital had at least 3 incidents over 40 minutes.
, hours AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, ev_ts, TIMESTAMP '2000-01-01 00:00:00') - k * INTERVAL 15 MINUTE AS ws,
         hospital_id, incident_id, bool_or(is_breach_sla) AS late, max(response_duration_minutes) AS worst
  FROM valid, range(0, 4) r(k) WHERE hospital_id IS NOT NULL GROUP BY ALL
), grouped AS (
  SELECT ws, hospital_id, count(*) AS n, count(*) FILTER (WHERE late) AS b, max(worst) AS worst FROM hours GROUP BY ws, hospital_id
)
SELECT ws AS window_start, ws + INTERVAL 60 MINUTE AS window_end, hospital_id, n AS incident_count, b AS breach_count,
       CAST((20000 * b + n) // (2 * n) AS DOUBLE) / 10000 AS breach_rate, worst AS worst_response_minutes
FROM grouped WHERE b >= 3
