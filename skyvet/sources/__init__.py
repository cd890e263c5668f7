"""Readers and writers for logs, feature tables, detectors, predictions and reports."""
