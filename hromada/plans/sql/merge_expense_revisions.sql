-- After every load is merged the stored table equals the current expense lines.
{{ingest_expense_feed}}
