-- uses: merged_detections as dated_detections, route_travel_times, study_files
SELECT * EXCLUDE (day_of_week), service_date IN (
    SELECT service_date FROM late_detections JOIN study_files USING (source_file) WHERE record_id IS NOT NULL
) AS refreshed
FROM route_travel_times
