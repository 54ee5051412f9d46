"""Readers: the warehouse's input tables, switch log files, dimension files and topic messages."""
