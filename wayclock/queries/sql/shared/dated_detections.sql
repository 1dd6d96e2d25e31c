-- uses: study_files
SELECT * FROM detections JOIN study_files USING (source_file)
