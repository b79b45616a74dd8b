-- Return and write-off lines: negative quantity, raw values.
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM invoice_lines WHERE Quantity < 0
