-- Every file name that is exactly the daily log of a real date.
SELECT source_file, service_date
FROM (
    SELECT source_file,
           try_strptime(regexp_replace(source_file, '^(\d{4})_(\d+)_BTdata/Data[a-z]{3}(\d+)\.csv$', '\1-\2-\3'),
                        '%Y-%m-%d')::DATE AS service_date
    FROM (SELECT source_file FROM detections UNION SELECT source_file FROM detection_lines
          UNION SELECT source_file FROM late_detections)
)
WHERE source_file = strftime(service_date, '%Y_%-m_BTdata/Data') || lower(strftime(service_date, '%b%-d')) || '.csv'
