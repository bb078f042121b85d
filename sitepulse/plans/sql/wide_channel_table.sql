-- Declared channels of each site aligned on the 10-minute grid.
WITH r AS (
  SELECT site_id, ts, device || '_' || metric AS channel, value FROM sensor_history
  WHERE device || '_' || metric IN ('LT_05-01_presentvalue', 'Air_05-01_T', 'Air_05-01_H', 'Air_05-01_CO2', 'Air_05-01_COV', 'Room_05-01_people_count_all', 'Room_05-01_people_count_max', 'Son_05-01_lmax', 'Son_05-01_leq', 'Son_05-01_spl', 'Son_05-02_lmax', 'Son_05-02_leq', 'Son_05-02_spl', 'TempEx_05-01_temperature', 'TempEx_05-01_humidity', 'Desk_05-01_temperature', 'Desk_05-01_humidity', 'Desk_05-01_occupancy', 'Desk_05-02_temperature', 'Desk_05-02_humidity', 'Desk_05-02_occupancy', 'Desk_05-03_temperature', 'Desk_05-03_humidity', 'Desk_05-03_occupancy', 'Desk_05-04_temperature', 'Desk_05-04_humidity', 'Desk_05-04_occupancy', 'Desk_05-05_temperature', 'Desk_05-05_humidity', 'Desk_05-05_occupancy', 'Desk_05-06_temperature', 'Desk_05-06_humidity', 'Desk_05-06_occupancy'))
SELECT site_id, ts::TIMESTAMP AS ts,
       max(value) FILTER (WHERE channel = 'LT_05-01_presentvalue') AS LT_05_01_presentvalue,
       max(value) FILTER (WHERE channel = 'Air_05-01_T') AS Air_05_01_T,
       max(value) FILTER (WHERE channel = 'Air_05-01_H') AS Air_05_01_H,
       max(value) FILTER (WHERE channel = 'Air_05-01_CO2') AS Air_05_01_CO2,
       max(value) FILTER (WHERE channel = 'Air_05-01_COV') AS Air_05_01_COV,
       max(value) FILTER (WHERE channel = 'Room_05-01_people_count_all') AS Room_05_01_people_count_all,
       max(value) FILTER (WHERE channel = 'Room_05-01_people_count_max') AS Room_05_01_people_count_max,
       max(value) FILTER (WHERE channel = 'Son_05-01_lmax') AS Son_05_01_lmax,
       max(value) FILTER (WHERE channel = 'Son_05-01_leq') AS Son_05_01_leq,
       max(value) FILTER (WHERE channel = 'Son_05-01_spl') AS Son_05_01_spl,
       max(value) FILTER (WHERE channel = 'Son_05-02_lmax') AS Son_05_02_lmax,
       max(value) FILTER (WHERE channel = 'Son_05-02_leq') AS Son_05_02_leq,
       max(value) FILTER (WHERE channel = 'Son_05-02_spl') AS Son_05_02_spl,
       max(value) FILTER (WHERE channel = 'TempEx_05-01_temperature') AS TempEx_05_01_temperature,
       max(value) FILTER (WHERE channel = 'TempEx_05-01_humidity') AS TempEx_05_01_humidity,
       max(value) FILTER (WHERE channel = 'Desk_05-01_temperature') AS Desk_05_01_temperature,
       max(value) FILTER (WHERE channel = 'Desk_05-01_humidity') AS Desk_05_01_humidity,
       max(value) FILTER (WHERE channel = 'Desk_05-01_occupancy') AS Desk_05_01_occupancy,
       max(value) FILTER (WHERE channel = 'Desk_05-02_temperature') AS Desk_05_02_temperature,
       max(value) FILTER (WHERE channel = 'Desk_05-02_humidity') AS Desk_05_02_humidity,
       max(value) FILTER (WHERE channel = 'Desk_05-02_occupancy') AS Desk_05_02_occupancy,
       max(value) FILTER (WHERE channel = 'Desk_05-03_temperature') AS Desk_05_03_temperature,
       max(value) FILTER (WHERE channel = 'Desk_05-03_humidity') AS Desk_05_03_humidity,
       max(value) FILTER (WHERE channel = 'Desk_05-03_occupancy') AS Desk_05_03_occupancy,
       max(value) FILTER (WHERE channel = 'Desk_05-04_temperature') AS Desk_05_04_temperature,
       max(value) FILTER (WHERE channel = 'Desk_05-04_humidity') AS Desk_05_04_humidity,
       max(value) FILTER (WHERE channel = 'Desk_05-04_occupancy') AS Desk_05_04_occupancy,
       max(value) FILTER (WHERE channel = 'Desk_05-05_temperature') AS Desk_05_05_temperature,
       max(value) FILTER (WHERE channel = 'Desk_05-05_humidity') AS Desk_05_05_humidity,
       max(value) FILTER (WHERE channel = 'Desk_05-05_occupancy') AS Desk_05_05_occupancy,
       max(value) FILTER (WHERE channel = 'Desk_05-06_temperature') AS Desk_05_06_temperature,
       max(value) FILTER (WHERE channel = 'Desk_05-06_humidity') AS Desk_05_06_humidity,
       max(value) FILTER (WHERE channel = 'Desk_05-06_occupancy') AS Desk_05_06_occupancy
FROM r GROUP BY site_id, ts
