-- The sender's distinct messages without a labelled counterpart.
SELECT *, 'undefined' AS category FROM (
  SELECT dialog, message_date, message_text, "user".id AS user_id FROM chat_messages WHERE "user".id = '7300451122'
  EXCEPT
  SELECT dialog, message_date, message_text, user_id FROM label_store WHERE category IS NOT NULL AND category <> 'undefined')
