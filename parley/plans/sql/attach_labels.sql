-- Messages joined to labelled texts.
SELECT DISTINCT regexp_extract(path, '[^/]*$') AS file_name, l.category, m.message_date, m.message_text
FROM chat_messages m JOIN (SELECT DISTINCT message_text, category FROM label_store WHERE category IS NOT NULL AND category <> 'undefined') l
  ON m.message_text = l.message_text
