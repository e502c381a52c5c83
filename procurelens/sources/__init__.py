"""Readers and writers of tables, extract lines, CSV, JDBC and text."""
