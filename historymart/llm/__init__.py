"""Operators for preparing training text: tokenising, mixing, de-duplication, scoring."""
