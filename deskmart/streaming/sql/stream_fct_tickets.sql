-- Once every file has arrived, the live fact is the ticket fact.
FROM $fct_tickets
