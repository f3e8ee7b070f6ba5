"""Warehouse, reports and analytics for portfolios of overdue tax debt, on Apache Spark."""
