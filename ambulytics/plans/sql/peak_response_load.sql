-- Incidents under way at every response start, counted one moment at a time.
, spans AS (
  SELECT DISTINCT hospital_id, incident_id, start_ts, end_ts FROM valid WHERE hospital_id IS NOT NULL AND end_ts > start_ts
), moments AS (
  SELECT DISTINCT hospital_id, start_ts AS moment FROM spans
), loads AS (
  SELECT m.hospital_id, m.moment, count(DISTINCT s.incident_id) AS n
  FROM moments m JOIN spans s ON s.hospital_id = m.hospital_id AND s.start_ts <= m.moment AND m.moment < s.end_ts
  GROUP BY m.hospital_id, m.moment
)
SELECT hospital_id, CAST(moment AS DATE) AS load_date, max(n) AS peak_responses, min_by(moment, row(-n, moment)) AS peak_ts
FROM loads GROUP BY hospital_id, CAST(moment AS DATE)
