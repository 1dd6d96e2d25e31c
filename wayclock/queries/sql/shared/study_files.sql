-- uses: log_files
SELECT * FROM log_files WHERE service_date BETWEEN DATE '2017-01-01' AND DATE '2018-01-31'
