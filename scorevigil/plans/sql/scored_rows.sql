-- The scored loans, each repeated once per confirmed-fraud log of its customer.
SELECT *, unnest(range(copies)) AS copy_number FROM $scored_loans
