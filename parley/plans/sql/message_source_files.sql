-- Folder, file name and crawl instant of every source path.
SELECT path, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$') AS file_name,
       TRY_CAST(NULLIF(regexp_extract(regexp_extract(path, '[^/]*$'), '^(\d+)\.json$', 1), '') AS BIGINT) AS crawl_ns
FROM chat_messages
