"""Readers: landed tables, topics, snapshots, JSON files and JDBC."""
