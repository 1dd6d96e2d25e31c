-- uses: dated_detections
SELECT *, greatest(0, ceil(time_us / 3e8))::INTEGER AS slot
FROM (
    SELECT *, try_cast(round(time_h * 3.6e9) AS BIGINT) AS time_us,
           try_cast(round(duration_s * 1e6) AS BIGINT) AS dwell_us
    FROM dated_detections
    WHERE node_id IS NOT NULL AND time_h < 24 AND duration_s <= 3600
)
WHERE time_us IS NOT NULL AND dwell_us IS NOT NULL
