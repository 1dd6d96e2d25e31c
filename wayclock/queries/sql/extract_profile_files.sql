-- uses: landed_lines as dated_detections, load_corridor_files as corridors, link_profiles
SELECT 'Corridor_' || corridor || '_' || direction || strftime(service_date, '/%m_%d_%y.csv') AS file_path, slot,
       list(link_name ORDER BY link_no) AS link_names, list(travel_h ORDER BY link_no) AS link_hours,
       coalesce(sum(travel_h), 0) AS total_h, strftime(service_date, '%m/%d/%y') AS date_label,
       strftime(service_date, '%w') AS day_label
FROM link_profiles
GROUP BY corridor, direction, service_date, slot
