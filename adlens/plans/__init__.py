"""End-to-end ad-load jobs, reports and data-quality checks."""
