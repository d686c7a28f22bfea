"""Declared schemas, validated loads, the history store and table writers."""
