"""Readers for the input tables, the change topic and the JSON documents they contain."""
