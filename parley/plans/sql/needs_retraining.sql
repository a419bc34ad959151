-- Labelled count against no saved model.
SELECT count(*) AS labelled, NULL::BIGINT AS previous, true AS retrain FROM label_store WHERE category IS NOT NULL AND category <> 'undefined'
