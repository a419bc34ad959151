-- Distinct versions of each sender's record with their validity.
WITH v AS (SELECT "user".id AS user_id, "user" AS u, min(CASE WHEN regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(message_date, '%Y-%m-%d')::DATE END) AS valid_from FROM chat_messages
           WHERE "user".id IS NOT NULL AND CASE WHEN regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(message_date, '%Y-%m-%d')::DATE END IS NOT NULL GROUP BY "user".id, "user"),
o AS (SELECT *, row_number() OVER w AS version, lead(valid_from) OVER w AS nxt FROM v
      WINDOW w AS (PARTITION BY user_id ORDER BY valid_from, u.first_name NULLS FIRST, u.premium NULLS FIRST,
                   u.status NULLS FIRST))
SELECT user_id, version::INTEGER AS version, u.first_name AS first_name, u.premium AS premium, u.status AS status,
       valid_from, nxt - 1 AS valid_to FROM o
