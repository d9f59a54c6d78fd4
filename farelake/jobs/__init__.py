"""Batch jobs. Each job publishes its tables and reports together as a new layer version."""
