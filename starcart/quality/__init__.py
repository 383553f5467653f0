"""Data quality audits for missing, unparseable, duplicate or inconsistent data in an export."""
