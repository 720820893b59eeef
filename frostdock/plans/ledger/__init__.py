"""Monthly expense ledger reports and payroll reconciliation."""
