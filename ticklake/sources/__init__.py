"""Readers and writers for the topic, the bronze, silver and gold layers, and the warehouse."""
