-- JSON incident events; payload is the raw text where usable, equal to the job's value once parsed.
SELECT event_id, incident_id,
       CASE WHEN payload IS NULL THEN NULL
            WHEN NOT json_valid(payload) THEN NULL
            WHEN json_type(payload) = 'OBJECT' AND len(json_keys(payload)) <> len(list_distinct(json_keys(payload))) THEN NULL
            ELSE payload END AS payload,
       TIMESTAMP '2026-07-01 00:00:00' AS ingestion_ts
FROM incident_events
