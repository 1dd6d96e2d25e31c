SELECT DISTINCT *, count(DISTINCT uploaded_at) OVER record AS n_uploads
FROM late_detections
WHERE record_id IS NOT NULL
WINDOW record AS (PARTITION BY source_file, record_id)
QUALIFY uploaded_at = max(uploaded_at) OVER record
