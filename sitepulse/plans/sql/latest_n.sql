-- The two most recent readings of every series, rank 1 the latest.
SELECT site_id, device, metric, ts::TIMESTAMP AS ts, value, rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY site_id, device, metric ORDER BY ts DESC) AS rank
      FROM sensor_history)
WHERE rank <= 2
