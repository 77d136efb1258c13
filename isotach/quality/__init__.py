"""Quality gates that can abort a load, and audits that report data quality issues."""
