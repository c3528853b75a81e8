"""Readers and writers: input tables, stored tables, scoring files, reports and the model registry."""
