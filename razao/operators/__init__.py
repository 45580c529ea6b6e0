"""DataFrame-to-DataFrame operators on ledger lines, records and reports."""
