-- uses: stream_late_corrections as newest
SELECT *, NULL::TIMESTAMP AS uploaded_at, 'kept' AS merge_action
FROM detections ANTI JOIN newest USING (source_file, record_id)
UNION ALL
SELECT * EXCLUDE (n_uploads),
       CASE WHEN EXISTS (FROM detections d WHERE d.source_file = n.source_file AND d.record_id = n.record_id)
            THEN 'updated' ELSE 'inserted' END
FROM newest n
