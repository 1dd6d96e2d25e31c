-- uses: judged_lines
SELECT line_id, source_file, line_text, n_fields, reason FROM judged_lines WHERE reason IS NOT NULL
