-- continues: fact_by_month
SELECT * FROM monthly WHERE incident_ts >= TIMESTAMP '2026-02-15 00:00:00' AND incident_ts < TIMESTAMP '2026-04-01 00:00:00'
