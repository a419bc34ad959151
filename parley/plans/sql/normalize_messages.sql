-- Typed message records.
SELECT path, CASE WHEN regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(message_date, '%Y-%m-%d')::DATE END AS message_date,
       CASE WHEN regexp_full_match(crawling_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}')
            THEN try_strptime(crawling_date, '%Y-%m-%d %H:%M:%S.%f') END AS crawled_at,
       "user".id AS sender_id, "user"."_" AS sender_kind,
       CASE WHEN "user".first_name = 'None' THEN NULL ELSE "user".first_name END AS first_name, CASE WHEN "user".last_name = 'None' THEN NULL ELSE "user".last_name END AS last_name,
       CASE WHEN "user".username = 'None' THEN NULL ELSE "user".username END AS username,
       CASE WHEN "user".bot = 'True' THEN true WHEN "user".bot = 'False' THEN false END AS is_bot, CASE WHEN "user".premium = 'True' THEN true WHEN "user".premium = 'False' THEN false END AS is_premium,
       CASE WHEN "user".deleted = 'True' THEN true WHEN "user".deleted = 'False' THEN false END AS is_deleted, CASE WHEN "user".is_self = 'True' THEN true WHEN "user".is_self = 'False' THEN false END AS is_self
FROM chat_messages
