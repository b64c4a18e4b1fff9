"""Readers for input tables, and writers for results and intermediate state on shared storage."""
