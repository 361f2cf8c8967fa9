"""The data-quality framework: checks, audits, run history, gates and reports."""
