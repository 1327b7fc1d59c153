"""Reconcile a seller's ERP invoices with marketplace settlement ledgers on Apache Spark."""

__version__ = "0.1.0"
