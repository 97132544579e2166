-- One row per data row of a delivered file and required column, with its value and fault.
WITH split AS (
    SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM dataset_lines
    WHERE NOT regexp_full_match(line, ' *')
), required(column_name, low, high) AS (
    VALUES ('city', NULL, NULL), ('date', NULL, NULL), ('temperature', -40, 50),
           ('rain_probability', 0, 100), ('wind_speed', 0, 60), ('humidity', 0, 100)
), texts AS (
    SELECT r.file_id, r.line_no, required.*, list_position(h.fields, column_name) AS place,
           nullif(r.fields[place], '') AS field
    FROM split r JOIN split h ON r.file_id = h.file_id AND h.is_header AND NOT r.is_header, required
), typed AS (
    SELECT *,
           CASE WHEN low IS NOT NULL AND regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END AS number,
           CASE WHEN column_name = 'date' AND regexp_full_match(field, '\d{4}-\d\d-\d\d') AND field >= '0001'
                THEN try_cast(field AS DATE) END AS day
    FROM texts
)
SELECT file_id, line_no, column_name, field, number, day,
       CASE WHEN place IS NULL THEN 'missing_column'
            WHEN field IS NULL THEN 'missing_value'
            WHEN column_name = 'date' AND day IS NULL THEN 'bad_date'
            WHEN low IS NOT NULL AND number IS NULL THEN 'not_number'
            WHEN number < low THEN 'below_minimum'
            WHEN number > high THEN 'above_maximum' END AS fault
FROM typed
