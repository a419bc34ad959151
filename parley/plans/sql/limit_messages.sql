-- The newest 10,000,000 messages with their rank.
SELECT * FROM (
  SELECT path, CASE WHEN regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(message_date, '%Y-%m-%d')::DATE END AS message_date,
         row_number() OVER (ORDER BY CASE WHEN regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(message_date, '%Y-%m-%d')::DATE END DESC NULLS LAST, path) AS rank
  FROM chat_messages) WHERE rank <= 10000000
