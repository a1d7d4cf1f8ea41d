-- Valid incidents whose metadata object has source '911' (text or number), with the caller language.
SELECT incident_id, json_extract_string(metadata_json, '$.source') AS source_channel,
       json_extract_string(metadata_json, '$.language') AS language_code
FROM valid
WHERE json_type(metadata_json) = 'OBJECT'
  AND json_type(metadata_json, '$.source') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_extract_string(metadata_json, '$.source') = '911'
