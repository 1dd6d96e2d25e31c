WITH tokens AS (
    SELECT corridor, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM (
        SELECT source_file[10:-5] AS corridor,
               regexp_extract_all(file_text || chr(10), '(?:"(?:[^"]|"")*")?[^,\n]*[,\n]') AS tokens
        FROM corridor_files WHERE regexp_full_match(source_file, 'Corridor_.+\.csv')
    )
), fields AS (
    SELECT corridor, token_no, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
           CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END AS field,
           count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY corridor ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS record_no
    FROM tokens
), records AS (
    SELECT corridor, record_no, list(field ORDER BY token_no) AS fields
    FROM fields GROUP BY corridor, record_no HAVING list(raw) <> ['']
), picked AS (
    SELECT corridor,
           [fields[list_position(header, name)] FOR name IN ['ExtendedData/Data/0/value', 'longitude',
               'latitude', 'left', 'right', 'ExtendedData/Data/5/value']] AS wanted,
           [nullif(nullif(trim(field, ' '), ''), 'NaN') FOR field IN wanted[1:5]] AS texts,
           [CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(try_cast(field AS DOUBLE)) THEN field::DOUBLE END FOR field IN texts] AS numbers
    FROM (
        SELECT *, first(fields) OVER in_file AS header FROM records
        WINDOW in_file AS (PARTITION BY corridor ORDER BY record_no)
        QUALIFY row_number() OVER in_file > 1
    )
    WHERE len(fields) = len(header)
)
SELECT corridor, try_cast(texts[1] AS BIGINT) AS node_id, numbers[2] AS longitude, numbers[3] AS latitude,
       nullif(wanted[6], '') AS street_near_by, numbers[4] AS left_rank, numbers[5] AS right_rank
FROM picked
WHERE list_count(wanted) = 6 AND list_count(numbers) = list_count(texts)
  AND node_id IS NOT DISTINCT FROM numbers[1]
