WITH elements AS (
    SELECT row_id, generate_subscripts(forecasts, 1)::INT - 1 AS element_no, unnest(forecasts, recursive := true)
    FROM evaluation_rows
), ranges(measure, bottom, ceiling) AS (
    VALUES ('temperature', -100, 400), ('rain_probability', 0, 1000), ('wind_speed', 0, 200), ('humidity', 0, 1000)
), tenths AS (
    SELECT *, least(greatest(round_even((least(q10, q90)::DECIMAL(30, 12) * 10)::DOUBLE, 0), bottom), ceiling) AS a,
           least(greatest(round_even((greatest(q10, q90)::DECIMAL(30, 12) * 10)::DOUBLE, 0), bottom), ceiling) AS b,
           unnest(range(1, 8))::INT AS day_no
    FROM elements JOIN ranges USING (measure)
    WHERE q10 + q90 IS NOT NULL
)
SELECT row_id, element_no, day_no, measure,
       greatest(round_even((a + b) / 2 - (b - a) / 2 * sqrt(day_no), 0), bottom) / 10 AS low,
       least(round_even((a + b) / 2 + (b - a) / 2 * sqrt(day_no), 0), ceiling) / 10 AS high
FROM tenths
