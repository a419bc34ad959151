-- Per host, joined networks in seq order with adjacent repeats merged.
WITH j AS (SELECT DISTINCT ON (host, seq) host, seq, regexp_extract(line, '''(.*)''\s*$', 1) AS network FROM host_log_lines
           WHERE contains(line, 'Connected to wireless network')),
f AS (SELECT *, CASE WHEN lag(network) OVER (PARTITION BY host ORDER BY seq) IS NOT DISTINCT FROM network
                     AND row_number() OVER (PARTITION BY host ORDER BY seq) > 1 THEN 0 ELSE 1 END AS opens FROM j),
r AS (SELECT *, sum(opens) OVER (PARTITION BY host ORDER BY seq ROWS UNBOUNDED PRECEDING) AS pos FROM f)
SELECT host, pos::INTEGER AS pos, arg_min(network, seq) AS network, min(seq) AS first_seq,
       max(seq) AS last_seq, count(*) AS joins FROM r GROUP BY host, pos
