-- Latest real Air value and latest row of each site.
SELECT site_id,
       max(CASE WHEN device LIKE 'Air%' AND value IS NOT NULL THEN ts END)::TIMESTAMP AS last_air_ts,
       max(ts)::TIMESTAMP AS last_ts
FROM sensor_history GROUP BY site_id
