-- Family of each known device: the first family name found in the device name.
SELECT site_id, device,
       CASE WHEN contains(device, 'Air') THEN 'Air' WHEN contains(device, 'LT') THEN 'LT'
            WHEN contains(device, 'Desk') THEN 'Desk' WHEN contains(device, 'TempEx') THEN 'TempEx'
            WHEN contains(device, 'Light') THEN 'Light' WHEN contains(device, 'Room') THEN 'Room'
            WHEN contains(device, 'Son') THEN 'Son' END AS family
FROM (SELECT DISTINCT site_id, device FROM uplinks WHERE device IS NOT NULL)
WHERE family IS NOT NULL
