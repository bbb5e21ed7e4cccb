WITH groups AS (
    SELECT state || county || tract || block_group AS geoid, COLUMNS('^b\d'),
        MAP {
            'b25044_001e': [b25044_003e, b25044_010e],
            'b15003_001e': [b15003_022e, b15003_023e, b15003_024e, b15003_025e],
            'b08301_001e': [b08301_003e, b08301_004e, b08301_010e, b08301_021e]
        } AS terms
    FROM survey_groups
), cells AS (
    SELECT * FROM groups UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^b\d')))
)
SELECT geoid, column_name, 'missing' AS rule, value FROM cells WHERE value IS NULL
UNION ALL
SELECT geoid, column_name, 'negative', value FROM cells WHERE value < 0
UNION ALL
SELECT geoid, column_name, 'fractional', value FROM cells WHERE value != floor(value) AND column_name NOT LIKE 'b19%'
UNION ALL
SELECT geoid, column_name, 'exceeded', value
FROM cells
WHERE terms[column_name] IS NOT NULL AND value < coalesce(list_sum(terms[column_name]), 0)
