"""Batch jobs that populate or report on a datamart. Every job is safe to rerun."""
