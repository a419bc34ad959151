-- The sender's labelled messages, split by text hash.
SELECT DISTINCT regexp_extract(path, '[^/]*$') AS file_name, l.category, m.message_date, m.message_text,
       CASE WHEN ('0x' || substr(md5('45:' || m.message_text), 1, 8))::UBIGINT / 4294967296.0 < 0.7 THEN 'Train' ELSE 'Test' END AS dataset
FROM chat_messages m JOIN (SELECT DISTINCT message_text, category FROM label_store WHERE category IS NOT NULL AND category <> 'undefined') l
  ON m.message_text = l.message_text
WHERE m."user".id = '7300451122'
