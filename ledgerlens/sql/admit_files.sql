-- Which listed files may be processed: accepted names and size limits per route.
SELECT file_path,
       reason IS NULL AS admitted,
       reason
FROM (
  SELECT file_path,
         CASE
           WHEN NOT (split_part(file_path, '/', -1) LIKE '%.xlsx' OR split_part(file_path, '/', -1) LIKE '%.xls')
             THEN 'unsupported_type'
           WHEN size_bytes > CASE WHEN route = 'sync' THEN 5242880 ELSE 10485760 END
             THEN 'too_large'
         END AS reason
  FROM statement_files
)
