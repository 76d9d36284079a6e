"""Warehouse inspection queries and data quality audits for inconsistent or anomalous history."""
