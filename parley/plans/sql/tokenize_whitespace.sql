-- Lower-cased descriptions split at single white-space characters, trailing empties dropped.
WITH s AS (SELECT InvoiceNo, StockCode, Description, regexp_split_to_array(lower(Description), '[ \t\n\x0B\f\r]') AS p FROM invoice_lines WHERE Description IS NOT NULL)
SELECT InvoiceNo, StockCode, Description,
       p[1:coalesce(list_max(list_transform(p, lambda x, i: CASE WHEN x <> '' THEN i END)), 0)] AS tokens FROM s
