"""Readers and writers for raw exports, the taxi ID lookup table, the trip store and saved tables."""
