"""Data quality audits for late, incomplete, duplicate or inconsistent source data."""
