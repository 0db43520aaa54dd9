-- File count, total bytes and last update of the archive.
SELECT CAST(count(*) AS BIGINT) AS files, CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes,
       max(modification_time) AS last_update
FROM archive_files
