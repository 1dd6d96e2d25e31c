-- uses: landed_lines
SELECT service_date, record_id, mac_id, node_id, date_text, time_h, duration_s FROM landed_lines
