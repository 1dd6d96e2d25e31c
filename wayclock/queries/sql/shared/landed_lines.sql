-- uses: judged_lines, study_files
SELECT * FROM judged_lines WHERE reason IS NULL AND source_file IN (SELECT source_file FROM study_files)
