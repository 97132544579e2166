-- uses: daily_values
SELECT 'all' AS part, measure, dataset = 'training' AS is_reference, value FROM daily_values
