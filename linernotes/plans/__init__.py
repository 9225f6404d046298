"""Batch jobs for crawl planning, extraction, staging, warehouse loads, reports and audits."""
