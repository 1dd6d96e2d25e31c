-- uses: sightings, route_stops
WITH RECURSIVE walk AS (
    SELECT corridor, direction, service_date, mac_id, time_us AS depart_us, time_us AS arrive_us,
           []::BIGINT[] AS step_us, stop_no, n_sensors
    FROM route_stops JOIN sightings USING (node_id) WHERE stop_no = 1
    UNION ALL
    SELECT corridor, direction, walk.service_date, walk.mac_id, depart_us, min(time_us),
           list_append(step_us, min(time_us) - arrive_us), stop.stop_no, stop.n_sensors
    FROM walk
    JOIN route_stops stop USING (corridor, direction)
    JOIN sightings seen
      ON seen.node_id = stop.node_id AND seen.mac_id = walk.mac_id AND seen.service_date = walk.service_date
    WHERE stop.stop_no = walk.stop_no + 1 AND time_us > arrive_us AND time_us <= arrive_us + 3600000000
    GROUP BY corridor, direction, walk.service_date, walk.mac_id, depart_us, arrive_us, step_us, stop.stop_no,
             stop.n_sensors
)
SELECT * EXCLUDE (stop_no, n_sensors) FROM walk WHERE stop_no = n_sensors
