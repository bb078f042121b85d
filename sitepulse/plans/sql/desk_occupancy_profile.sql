-- Share of occupied readings per desk, Paris weekday (Monday 0) and hour.
WITH o AS (
  SELECT site_id, device, timezone('Europe/Paris', ts) AS wall, value
  FROM sensor_history
  WHERE device LIKE 'Desk%' AND metric = 'occupancy' AND value IS NOT NULL)
SELECT site_id, device, (isodow(wall) - 1)::INTEGER AS weekday, hour(wall)::INTEGER AS hour,
       count(*)::BIGINT AS n, avg(CASE WHEN value IN (1, 2) THEN 1.0 ELSE 0.0 END) AS occupied_share
FROM o GROUP BY ALL
