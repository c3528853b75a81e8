"""Test suite for playerworth."""
