-- The archive folder as a table.
SELECT path, regexp_extract(path, '[^/]*$', 0) AS file_name, length, modification_time FROM archive_files
