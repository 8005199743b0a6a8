-- The lines that an incremental run after that one takes in.
SELECT * FROM lines
WHERE transaction_date >= (SELECT max(transaction_date) - 10 FROM earlier_lines)
    OR (SELECT max(transaction_date) FROM earlier_lines) IS NULL
