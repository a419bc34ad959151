-- One sender record per id, from the id's latest message; one all-null row for missing ids.
WITH ranked AS (
  SELECT "user", row_number() OVER (PARTITION BY "user".id
           ORDER BY CASE WHEN regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(message_date, '%Y-%m-%d')::DATE END DESC NULLS LAST, crawling_date DESC NULLS LAST, path DESC) AS r
  FROM chat_messages WHERE "user".id IS NOT NULL)
SELECT "user"."_" AS "_", "user"."id" AS "id", "user"."is_self" AS "is_self", "user"."contact" AS "contact", "user"."mutual_contact" AS "mutual_contact", "user"."deleted" AS "deleted", "user"."bot" AS "bot", "user"."bot_chat_history" AS "bot_chat_history", "user"."bot_nochats" AS "bot_nochats", "user"."verified" AS "verified", "user"."restricted" AS "restricted", "user"."min" AS "min", "user"."bot_inline_geo" AS "bot_inline_geo", "user"."support" AS "support", "user"."scam" AS "scam", "user"."apply_min_photo" AS "apply_min_photo", "user"."fake" AS "fake", "user"."bot_attach_menu" AS "bot_attach_menu", "user"."premium" AS "premium", "user"."attach_menu_enabled" AS "attach_menu_enabled", "user"."bot_can_edit" AS "bot_can_edit", "user"."close_friend" AS "close_friend", "user"."stories_hidden" AS "stories_hidden", "user"."stories_unavailable" AS "stories_unavailable", "user"."contact_require_premium" AS "contact_require_premium", "user"."bot_business" AS "bot_business", "user"."bot_has_main_app" AS "bot_has_main_app", "user"."access_hash" AS "access_hash", "user"."first_name" AS "first_name", "user"."last_name" AS "last_name", "user"."username" AS "username", "user"."phone" AS "phone", "user"."photo" AS "photo", "user"."status" AS "status", "user"."bot_info_version" AS "bot_info_version", "user"."restriction_reason" AS "restriction_reason", "user"."bot_inline_placeholder" AS "bot_inline_placeholder", "user"."lang_code" AS "lang_code", "user"."emoji_status" AS "emoji_status", "user"."usernames" AS "usernames", "user"."stories_max_id" AS "stories_max_id", "user"."color" AS "color", "user"."profile_color" AS "profile_color", "user"."bot_active_users" AS "bot_active_users" FROM ranked WHERE r = 1
UNION ALL
SELECT NULL::VARCHAR AS "_", NULL::VARCHAR AS "id", NULL::VARCHAR AS "is_self", NULL::VARCHAR AS "contact", NULL::VARCHAR AS "mutual_contact", NULL::VARCHAR AS "deleted", NULL::VARCHAR AS "bot", NULL::VARCHAR AS "bot_chat_history", NULL::VARCHAR AS "bot_nochats", NULL::VARCHAR AS "verified", NULL::VARCHAR AS "restricted", NULL::VARCHAR AS "min", NULL::VARCHAR AS "bot_inline_geo", NULL::VARCHAR AS "support", NULL::VARCHAR AS "scam", NULL::VARCHAR AS "apply_min_photo", NULL::VARCHAR AS "fake", NULL::VARCHAR AS "bot_attach_menu", NULL::VARCHAR AS "premium", NULL::VARCHAR AS "attach_menu_enabled", NULL::VARCHAR AS "bot_can_edit", NULL::VARCHAR AS "close_friend", NULL::VARCHAR AS "stories_hidden", NULL::VARCHAR AS "stories_unavailable", NULL::VARCHAR AS "contact_require_premium", NULL::VARCHAR AS "bot_business", NULL::VARCHAR AS "bot_has_main_app", NULL::VARCHAR AS "access_hash", NULL::VARCHAR AS "first_name", NULL::VARCHAR AS "last_name", NULL::VARCHAR AS "username", NULL::VARCHAR AS "phone", NULL::VARCHAR AS "photo", NULL::VARCHAR AS "status", NULL::VARCHAR AS "bot_info_version", NULL::VARCHAR AS "restriction_reason", NULL::VARCHAR AS "bot_inline_placeholder", NULL::VARCHAR AS "lang_code", NULL::VARCHAR AS "emoji_status", NULL::VARCHAR AS "usernames", NULL::VARCHAR AS "stories_max_id", NULL::VARCHAR AS "color", NULL::VARCHAR AS "profile_color", NULL::VARCHAR AS "bot_active_users" FROM (SELECT 1 FROM chat_messages WHERE "user" IS NULL OR "user".id IS NULL LIMIT 1)
