-- Networks joined on the two days before the day after the newest join.
WITH j AS (SELECT DISTINCT ON (host, seq) host, seq, regexp_extract(line, '[^ ]*$') AS network FROM host_log_lines
           WHERE contains(line, 'Connected to wireless network')
             AND CAST(logged_at AS DATE) BETWEEN (SELECT CAST(max(logged_at) AS DATE) + 1 FROM host_log_lines WHERE contains(line, 'Connected to wireless network')) - 2 AND (SELECT CAST(max(logged_at) AS DATE) + 1 FROM host_log_lines WHERE contains(line, 'Connected to wireless network')) - 1),
f AS (SELECT *, CASE WHEN lag(network) OVER (PARTITION BY host ORDER BY seq) IS NOT DISTINCT FROM network
                     AND row_number() OVER (PARTITION BY host ORDER BY seq) > 1 THEN 0 ELSE 1 END AS opens FROM j),
r AS (SELECT *, sum(opens) OVER (PARTITION BY host ORDER BY seq ROWS UNBOUNDED PRECEDING) AS pos FROM f)
SELECT host, pos::INTEGER AS pos, arg_min(network, seq) AS network, min(seq) AS first_seq
FROM r GROUP BY host, pos
