-- Every cell of every readable response.
SELECT file_name, record_no, position, column_name, fields[position] AS cell
FROM csv_fields
JOIN form_columns USING (file_name)
WHERE kind = 'searches' AND record_no > 3 AND len(fields) = width
