"""Data-quality reports and audits of the sales fact table."""
