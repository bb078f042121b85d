-- Daily present and valid buckets per channel, and valid / 144.
WITH g AS (
  SELECT site_id, device, metric, ts,
         CASE WHEN device LIKE 'Desk%' AND metric = 'occupancy' AND value = 1 THEN 2.0 ELSE value END AS v,
         CASE WHEN regexp_matches(device || '_' || metric, '^Desk_.*_occupancy') THEN 'desk_occupancy'
              WHEN regexp_matches(device || '_' || metric, '^Desk_.*_temperature') THEN 'desk_temperature'
              WHEN regexp_matches(device || '_' || metric, '^Desk_.*_humidity') THEN 'desk_humidity'
              WHEN regexp_matches(device || '_' || metric, '^Air_.*_CO2') THEN 'air_co2'
              WHEN regexp_matches(device || '_' || metric, '^Air_.*_COV') THEN 'air_cov'
              WHEN regexp_matches(device || '_' || metric, '^Air_.*_H') THEN 'air_h'
              WHEN regexp_matches(device || '_' || metric, '^Air_.*_T') THEN 'air_t'
              WHEN regexp_matches(device || '_' || metric, '^Room_.*_people_count') THEN 'room_people'
              WHEN regexp_matches(device || '_' || metric, '^Son_', 'i') THEN 'noise'
              WHEN regexp_matches(device || '_' || metric, '^TempEx_') THEN 'tempex' END AS grp
  FROM sensor_history),
c AS (
  SELECT g.*, CASE WHEN r.lo IS NULL OR (g.v >= r.lo AND (r.hi IS NULL OR g.v <= r.hi)) THEN g.v END AS masked
  FROM g LEFT JOIN range_rules r ON r.metric_group = g.grp)
SELECT site_id, device, metric, (ts::TIMESTAMP)::DATE AS day,
       count(v)::BIGINT AS present, count(masked)::BIGINT AS valid, count(masked) / 144.0 AS completeness
FROM c GROUP BY ALL
