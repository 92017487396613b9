"""Job-market operators: ingest, bronze extraction, silver cleaning, gold model, marts and analyses."""
