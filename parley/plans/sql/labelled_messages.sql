-- Store rows carrying a real label.
SELECT message_date, message_text, category FROM label_store WHERE category IS NOT NULL AND category <> 'undefined'
