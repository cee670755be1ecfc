"""The energy pipeline: staging, weather tables, wide table, reports and jobs."""
