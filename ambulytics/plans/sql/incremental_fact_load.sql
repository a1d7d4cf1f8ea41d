-- Arrivals above the median incident id, loaded when newer than the newest incident stored by the first load.
, cutoff AS (SELECT median(incident_id) AS c FROM incidents),
stored AS (SELECT max(ev_ts) AS latest FROM valid, cutoff WHERE incident_id <= c)
SELECT incident_id, ev_ts AS incident_ts, coalesce(ev_ts > latest, false) AS loaded
FROM valid, cutoff, stored WHERE incident_id > c
