-- Quantity total and line count per customer.
SELECT CustomerID, sum(Quantity)::BIGINT AS quantity_sum, count(*) AS rows_count FROM invoice_lines GROUP BY CustomerID
