-- Landed files with their faults: cut off, or without a real crawl time or message day in the right form.
WITH checked AS (
  SELECT path,
    crawling_date IS NULL AND message_date IS NULL AND message_text IS NULL AND dialog IS NULL AND post_author IS NULL
      AND is_channel IS NULL AND is_group IS NULL AND "user" IS NULL AS truncated,
    coalesce(regexp_full_match(crawling_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?') AND try_cast(crawling_date AS TIMESTAMP) IS NOT NULL, false) AS crawl_ok,
    coalesce(regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') AND try_cast(message_date AS DATE) IS NOT NULL, false) AS day_ok
  FROM chat_messages)
SELECT path, CASE WHEN truncated THEN ['truncated']
  ELSE list_filter([CASE WHEN NOT crawl_ok THEN 'bad_crawling_date' END, CASE WHEN NOT day_ok THEN 'bad_message_date' END], lambda x: x IS NOT NULL) END AS reasons
FROM checked WHERE truncated OR NOT crawl_ok OR NOT day_ok
