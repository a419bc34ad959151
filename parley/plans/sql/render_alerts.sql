-- Notifier texts for one sender in one chat.
SELECT path, chr(10) || chr(10) || coalesce(strftime(CASE WHEN regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(message_date, '%Y-%m-%d')::DATE END, '%Y-%m-%d'), '') || chr(10) || message_text AS rendered
FROM chat_messages WHERE "user".id = '7300451122' AND dialog = 'Мирослава К.' AND message_text IS NOT NULL
