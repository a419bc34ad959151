-- Of each host's latest ten reboots, those on the two days before the day after the newest reboot.
WITH b AS (SELECT DISTINCT ON (host, seq) host, seq, logged_at, line FROM host_log_lines WHERE unit = 'reboot'),
t AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY seq DESC) AS r FROM b)
SELECT host, seq, logged_at, line FROM t
WHERE r <= 10 AND CAST(logged_at AS DATE) BETWEEN (SELECT CAST(max(logged_at) AS DATE) + 1 FROM host_log_lines WHERE unit = 'reboot') - 2 AND (SELECT CAST(max(logged_at) AS DATE) + 1 FROM host_log_lines WHERE unit = 'reboot') - 1
