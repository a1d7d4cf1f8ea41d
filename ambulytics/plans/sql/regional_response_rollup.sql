-- Each level on its own; null names stay apart from sums over all names.
, located AS (
  SELECT h.region, h.state, h.city, g.incident_group_name AS g, v.*
  FROM valid v JOIN hospitals h ON h.hospital_id = v.hospital_id LEFT JOIN incident_groups g ON g.incident_type = v.incident_type
), leveled AS (
  SELECT 'city' AS level, region AS r, state AS s, city AS c, * FROM located
  UNION ALL SELECT 'state', region, state, NULL, * FROM located
  UNION ALL SELECT 'region', region, NULL, NULL, * FROM located
  UNION ALL SELECT 'total', NULL, NULL, NULL, * FROM located
)
SELECT level, r, s, c, g, count(*), count(*) FILTER (WHERE is_breach_sla), avg(response_duration_minutes), sum(cost_usd)
FROM leveled GROUP BY level, r, s, c, g
