-- uses: row_indicators
SELECT indicator, source_column, row_number() OVER (ORDER BY indicator) AS ordinal, count(*) AS true_rows
FROM row_indicators
GROUP BY indicator, source_column
