-- uses: valid_detections, corridors
SELECT service_date, record_id, mac_id, node_id, time_us, dwell_us, slot, corridor,
       if(isnan(longitude), NULL, longitude) AS longitude, if(isnan(latitude), NULL, latitude) AS latitude,
       street_near_by,
       if(isnan(left_rank), NULL, left_rank) AS left_rank, if(isnan(right_rank), NULL, right_rank) AS right_rank
FROM valid_detections JOIN corridors USING (node_id)
