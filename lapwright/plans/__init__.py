"""Batch pipeline that builds bronze, silver and gold tables from API responses and reports on them."""
