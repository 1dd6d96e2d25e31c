-- uses: sightings, route_links
SELECT corridor, direction, link_no, service_date, slot, count(*) AS n_matches, avg(travel_us) / 3.6e9 AS mean_h
FROM (
    SELECT corridor, direction, link_no, up.service_date, up.slot,
           down.time_us - up.time_us + up.dwell_us AS travel_us
    FROM route_links
    JOIN sightings up ON up.node_id = from_node
    JOIN sightings down
      ON down.node_id = to_node AND down.mac_id = up.mac_id AND down.service_date = up.service_date
    WHERE down.time_us > up.time_us
    QUALIFY down.time_us = min(down.time_us) OVER (PARTITION BY up, to_node)
        AND up.time_us = max(up.time_us) OVER (PARTITION BY down, from_node)
)
WHERE travel_us <= 3600000000
GROUP BY ALL
