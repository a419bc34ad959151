-- Per host, network and month: joins, and seconds until the next join, disconnection, reboot or the last line.
WITH lines AS (SELECT DISTINCT ON (host, seq) *, regexp_matches(line, '(?s)Connected to wireless network ''(.*)''\z') AS joined
               FROM host_log_lines WHERE logged_at IS NOT NULL),
timed AS (SELECT *, last_value(logged_at) OVER (PARTITION BY host ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_at FROM lines),
stays AS (SELECT host, joined, logged_at AS s, regexp_extract(line, '(?s)Connected to wireless network ''(.*)''\z', 1) AS network,
                 greatest(logged_at, coalesce(lead(logged_at) OVER (PARTITION BY host ORDER BY seq), last_at)) AS e
          FROM timed WHERE joined OR unit = 'reboot' OR ends_with(line, '-> disconnected')),
parts AS (SELECT *, unnest(generate_series(date_trunc('month', s)::TIMESTAMP, e::TIMESTAMP, INTERVAL 1 MONTH)) AS m FROM stays WHERE joined)
SELECT host, network, m::DATE AS month, count(*) FILTER (WHERE m = date_trunc('month', s)) AS joins,
       sum(epoch_us(least(e, m + INTERVAL 1 MONTH)) - epoch_us(greatest(s, m))) / 1e6 AS seconds
FROM parts GROUP BY host, network, m HAVING joins > 0 OR seconds > 0
