-- Invoice lines whose white-space tokens include 'red'.
SELECT InvoiceNo, StockCode, Description FROM invoice_lines
WHERE Description IS NOT NULL AND list_contains(regexp_split_to_array(lower(Description), '[ \t\n\x0B\f\r]'), 'red')
