"""Readers of the service's inputs: message topics, stored tables and lookups."""
