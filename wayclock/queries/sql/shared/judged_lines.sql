-- uses: log_files
WITH split AS (
    SELECT *, string_split(line_text, ',') AS fields,
           [trim(field, ' ') FOR field IN fields] AS trimmed,
           [field IN ('', 'NaN') FOR field IN trimmed] AS blank,
           [CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 THEN try_cast(field AS DOUBLE) END FOR field IN trimmed] AS numbers
    FROM detection_lines LEFT JOIN log_files USING (source_file)
    WHERE line_text <> ''
)
SELECT line_id, source_file, line_text, len(fields)::INTEGER AS n_fields, service_date,
       nullif(fields[1], '') AS record_id, nullif(fields[2], '') AS mac_id,
       CASE WHEN numbers[3] = floor(numbers[3]) THEN try_cast(trimmed[3] AS BIGINT) END AS node_id,
       nullif(fields[4], '') AS date_text, numbers[5] AS time_h, numbers[6] AS duration_s,
       CASE WHEN service_date IS NULL THEN 'file_name'
            WHEN n_fields <> 6 THEN 'field_count'
            WHEN NOT blank[3] AND node_id IS NULL THEN 'node_id'
            WHEN NOT blank[5] AND try_cast(time_h * 3.6e9 AS BIGINT) IS NULL THEN 'time'
            WHEN NOT blank[6] AND try_cast(duration_s * 1e6 AS BIGINT) IS NULL THEN 'duration' END AS reason
FROM split
