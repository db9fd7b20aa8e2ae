WITH {_versions}, {_incidents},
located AS (SELECT * FROM incidents WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT a.id, a.primary_type, a.date, count(b.id) AS earlier_nearby
FROM located a
LEFT JOIN located b
  ON b.primary_type = a.primary_type AND b.date < a.date AND b.date >= a.date - INTERVAL 336 HOURS
  AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 2640 * 2640
GROUP BY ALL
