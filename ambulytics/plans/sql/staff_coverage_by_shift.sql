, shifts(shift_name, first_hour) AS (VALUES ('Night', 0), ('Day', 8), ('Evening', 16)),
counted AS (
  SELECT h.hospital_id, h.hospital_name, s.shift_name,
    (SELECT count(*) FROM staff t WHERE t.hospital_id = h.hospital_id AND t.active_flag = 1 AND lower(trim(t.shift)) = lower(s.shift_name)) AS heads,
    (SELECT count(*) FROM valid v WHERE v.hospital_id = h.hospital_id AND hour(v.ev_ts) // 8 * 8 = s.first_hour) AS incidents
  FROM hospitals h, shifts s
)
SELECT hospital_id, hospital_name, shift_name, heads AS active_staff, incidents AS incident_count,
       CASE WHEN heads > 0 THEN incidents / heads END AS incidents_per_staff
FROM counted
