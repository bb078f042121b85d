-- Desk occupancy with an occupied desk (1) counted as 2.
SELECT site_id, device, ts::TIMESTAMP AS ts,
       CASE WHEN value = 1 THEN 2.0 ELSE value END AS occupancy
FROM sensor_history
WHERE device LIKE 'Desk%' AND metric = 'occupancy'
