"""Sinks: raw tables with per-date replace, full-refresh tables, the audit log."""
