-- uses: landed_lines as dated_detections, valid_detections
SELECT line_id, service_date, mac_id, node_id, time_us, dwell_us, slot FROM valid_detections
