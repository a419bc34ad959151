-- Lower-cased descriptions split at single spaces, empty pieces dropped.
SELECT InvoiceNo, StockCode, Description, list_filter(string_split(lower(Description), ' '), lambda x: x <> '') AS tokens
FROM invoice_lines WHERE Description IS NOT NULL
