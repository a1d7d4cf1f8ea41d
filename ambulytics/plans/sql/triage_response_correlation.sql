-- Pearson correlation of triage and response minutes per type over rows with a triage time.
SELECT incident_type, CAST(count(*) AS BIGINT) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(triage_minutes) > 0 AND var_pop(response_duration_minutes) > 0
            THEN covar_pop(triage_minutes, response_duration_minutes)
                 / (sqrt(var_pop(triage_minutes)) * sqrt(var_pop(response_duration_minutes))) END AS correlation
FROM star WHERE triage_minutes IS NOT NULL GROUP BY incident_type
