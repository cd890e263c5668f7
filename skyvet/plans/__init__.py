"""End-to-end jobs that read stored inputs and write outputs and reports."""
