-- Validity group of each channel: first matching pattern, anchored at the start.
SELECT channel,
       CASE WHEN regexp_matches(channel, '^Desk_.*_occupancy') THEN 'desk_occupancy'
            WHEN regexp_matches(channel, '^Desk_.*_temperature') THEN 'desk_temperature'
            WHEN regexp_matches(channel, '^Desk_.*_humidity') THEN 'desk_humidity'
            WHEN regexp_matches(channel, '^Air_.*_CO2') THEN 'air_co2'
            WHEN regexp_matches(channel, '^Air_.*_COV') THEN 'air_cov'
            WHEN regexp_matches(channel, '^Air_.*_H') THEN 'air_h'
            WHEN regexp_matches(channel, '^Air_.*_T') THEN 'air_t'
            WHEN regexp_matches(channel, '^Room_.*_people_count') THEN 'room_people'
            WHEN regexp_matches(channel, '^Son_', 'i') THEN 'noise'
            WHEN regexp_matches(channel, '^TempEx_') THEN 'tempex' END AS metric_group
FROM (SELECT DISTINCT device || '_' || metric AS channel FROM sensor_history)
