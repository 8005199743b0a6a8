SELECT invoice_id, test_name, raw_value FROM line_failures
