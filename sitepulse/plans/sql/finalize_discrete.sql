-- Occupancy forced to 0 or 2 (after recoding 1 as 2); people counts floored at 0
-- and rounded half to even, null kept.
WITH r AS (
  SELECT site_id, device, metric, ts,
         CASE WHEN metric = 'occupancy' AND value = 1 THEN 2.0 ELSE value END AS v
  FROM sensor_history
  WHERE (device LIKE 'Desk%' AND metric = 'occupancy')
     OR (device LIKE 'Room%' AND metric IN ('people_count_all', 'people_count_max')))
SELECT site_id, device, metric, ts::TIMESTAMP AS ts,
       CASE WHEN metric = 'occupancy' THEN (CASE WHEN v IN (0, 2) THEN v ELSE 0.0 END)
            ELSE round_even(CASE WHEN v < 0 THEN 0.0 ELSE v END, 0) END AS value
FROM r
