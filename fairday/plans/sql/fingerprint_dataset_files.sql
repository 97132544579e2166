-- uses: csv_rows
WITH files AS (
    SELECT file_id, string_agg(line || chr(10), '' ORDER BY line_no) AS content,
           arg_min(line, line_no) FILTER (NOT regexp_full_match(line, ' *')) AS header_line
    FROM dataset_lines GROUP BY file_id
), extents AS (
    SELECT file_id, count(*) AS row_count, count(DISTINCT city) AS city_count,
           min(obs_date) AS date_from, max(obs_date) AS date_to
    FROM csv_rows GROUP BY file_id
)
SELECT file_id, sha256(content) AS sha256, strlen(content) AS size_bytes, coalesce(row_count, 0) AS row_count,
       CASE WHEN regexp_matches(header_line, '(^|,)(city|"city")(,|$)') THEN coalesce(city_count, 0) END AS city_count,
       date_from, date_to
FROM files LEFT JOIN extents USING (file_id)
