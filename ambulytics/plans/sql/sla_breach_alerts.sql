-- One-hour windows sliding by 15 minutes in which a hospital had at least 3 responses over 40 minutes.
WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(incident_ts, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                 THEN try_strptime(incident_ts, '%Y-%m-%d %H:%M:%S') END AS et
  FROM (SELECT DISTINCT * FROM stream_events)
), ok AS (
  SELECT * FROM timed WHERE et IS NOT NULL
), windows AS (
  SELECT ok.*, time_bucket(INTERVAL 15 MINUTE, et, TIMESTAMP '2000-01-01 00:00:00') - k * INTERVAL 15 MINUTE AS ws
  FROM ok, range(0, 4) r(k)
), grouped AS (
  SELECT ws, hospital_id, count(*) AS n, count(*) FILTER (WHERE response_duration_minutes > 40) AS b,
         max(response_duration_minutes) AS worst
  FROM windows
  GROUP BY ws, hospital_id
)
SELECT ws AS window_start, ws + INTERVAL 60 MINUTE AS window_end, hospital_id, n AS incident_count, b AS breach_count,
       CAST((20000 * b + n) // (2 * n) AS DOUBLE) / 10000 AS breach_rate, worst AS worst_response_minutes
FROM grouped WHERE b >= 3
