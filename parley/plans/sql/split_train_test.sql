-- Distinct labelled pairs split by a seeded text hash.
SELECT message_text, category, CASE WHEN ('0x' || substr(md5('45:' || message_text), 1, 8))::UBIGINT / 4294967296.0 < 0.7 THEN 'Train' ELSE 'Test' END AS dataset
FROM (SELECT DISTINCT message_text, category FROM label_store WHERE category IS NOT NULL AND category <> 'undefined')
