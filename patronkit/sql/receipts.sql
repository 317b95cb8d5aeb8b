-- Each receipt once.
SELECT DISTINCT * FROM delivery_receipts
