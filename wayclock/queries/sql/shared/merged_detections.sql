-- uses: merge_late_detections, study_files
SELECT * FROM merge_late_detections JOIN study_files USING (source_file)
