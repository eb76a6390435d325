"""Readers for the raw inputs of the workload."""
