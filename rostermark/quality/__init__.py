"""Data quality suites, key audits and KPI targets. Failures are returned as rows."""
