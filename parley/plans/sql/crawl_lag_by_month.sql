-- Crawl lag per message month: files, lower median, maximum and late rows.
WITH l AS (
  SELECT date_trunc('month', CASE WHEN regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(message_date, '%Y-%m-%d')::DATE END)::DATE AS month,
         (CAST(try_strptime(crawling_date, '%Y-%m-%d %H:%M:%S.%f') AS DATE) - CASE WHEN regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(message_date, '%Y-%m-%d')::DATE END) AS lag_days
  FROM chat_messages),
v AS (SELECT month, lag_days, row_number() OVER (PARTITION BY month ORDER BY lag_days) AS pos,
             count(*) OVER (PARTITION BY month) AS n
      FROM l WHERE month IS NOT NULL AND lag_days IS NOT NULL)
SELECT month, count(*) AS files,
       max(CASE WHEN pos = CAST(ceil(n / 2.0) AS BIGINT) THEN lag_days END)::INTEGER AS median_lag,
       max(lag_days)::INTEGER AS max_lag, count(*) FILTER (WHERE lag_days > 30) AS late
FROM v GROUP BY month
