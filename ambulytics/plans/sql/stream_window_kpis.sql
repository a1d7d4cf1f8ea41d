-- Closed 15-minute windows per hospital and type over the recorded events, watermark 10 minutes behind the latest time.
WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(incident_ts, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                 THEN try_strptime(incident_ts, '%Y-%m-%d %H:%M:%S') END AS et
  FROM stream_events
), ok AS (
  SELECT *, time_bucket(INTERVAL 15 MINUTE, et, TIMESTAMP '2000-01-01 00:00:00') AS ws FROM timed WHERE et IS NOT NULL
), mark AS (
  SELECT max(et) - INTERVAL 10 MINUTE AS w FROM ok
)
SELECT ws AS window_start, ws + INTERVAL 15 MINUTE AS window_end, hospital_id, incident_type,
       count(incident_id) AS incident_count, avg(response_duration_minutes) AS avg_response_duration_min,
       avg(triage_minutes) AS avg_triage_minutes, sum(cost_usd) AS total_cost_usd
FROM ok, mark WHERE ws + INTERVAL 15 MINUTE <= w
GROUP BY ws, hospital_id, incident_type
