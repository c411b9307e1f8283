"""Readers and writers: input tables, the topic, the warehouse, JDBC."""
