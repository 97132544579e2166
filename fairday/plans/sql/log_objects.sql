SELECT line_id, try_cast(line AS JSON) AS entry FROM prediction_log WHERE json_type(entry) = 'OBJECT'
