WITH RECURSIVE {_versions}, {_incidents},
near AS MATERIALIZED (
  SELECT a.id, b.id AS other, a.primary_type
  FROM incidents a
  JOIN incidents b ON b.primary_type = a.primary_type
    AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 2640 * 2640
),
dense AS MATERIALIZED (SELECT id FROM near GROUP BY id HAVING count(*) >= 5),
links AS MATERIALIZED (SELECT id, other FROM near WHERE id IN (FROM dense) AND other IN (FROM dense)),
reached AS (
  SELECT id, id AS other FROM dense
  UNION
  SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
),
spots AS MATERIALIZED (SELECT id, min(other) AS hotspot_id FROM reached GROUP BY id)
SELECT hotspot_id, any_value(primary_type) AS primary_type, count(DISTINCT spots.id) AS dense, count(DISTINCT other) AS incidents
FROM spots JOIN near ON near.id = spots.id
GROUP BY hotspot_id
