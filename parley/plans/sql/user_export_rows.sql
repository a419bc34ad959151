-- Distinct exported sender rows with typed flags.
SELECT DISTINCT "user".id AS id, CASE WHEN "user".is_self IN ('True', 'true') THEN true WHEN "user".is_self IN ('False', 'false') THEN false END AS is_self, "user".access_hash AS access_hash,
       "user".first_name AS first_name, "user".last_name AS last_name,
       CASE WHEN "user".stories_unavailable IN ('True', 'true') THEN true WHEN "user".stories_unavailable IN ('False', 'false') THEN false END AS stories_unavailable, "user".phone AS phone
FROM chat_messages WHERE "user" IS NOT NULL
