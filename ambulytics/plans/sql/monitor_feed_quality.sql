, daily AS (
  SELECT CAST(ev_ts AS DATE) AS d, unnest([
    {'c': 'hospital_id', 'bad': hospital_id IS NULL}, {'c': 'incident_type', 'bad': incident_type IS NULL},
    {'c': 'severity', 'bad': severity IS NULL}, {'c': 'patient_count', 'bad': patient_count IS NULL},
    {'c': 'response_start_ts', 'bad': start_ts IS NULL}, {'c': 'response_end_ts', 'bad': end_ts IS NULL},
    {'c': 'triage_minutes', 'bad': triage_minutes IS NULL}, {'c': 'ambulance_eta_minutes', 'bad': ambulance_eta_minutes IS NULL},
    {'c': 'city', 'bad': city IS NULL}, {'c': 'state', 'bad': state IS NULL}, {'c': 'cost_usd', 'bad': cost_usd IS NULL},
    {'c': 'metadata_json', 'bad': NOT meta_ok}]) AS x
  FROM parsed WHERE ev_ts IS NOT NULL
), counts AS (
  SELECT d, x.c AS c, count(*) AS n, count(*) FILTER (WHERE x.bad) AS bad FROM daily GROUP BY ALL
), based AS (
  SELECT *, coalesce(sum(n) OVER w, 0) AS bn, coalesce(sum(bad) OVER w, 0) AS bb FROM counts
  WINDOW w AS (PARTITION BY c ORDER BY d RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT d AS event_date, c AS column_name, n AS row_count, bad AS bad_rows, bn AS baseline_rows, bb AS baseline_bad_rows,
       CASE WHEN bn > 0 THEN bad / n > bb / bn + 3 * sqrt(bb / bn * (1 - bb / bn) / n) END AS alarm
FROM based
