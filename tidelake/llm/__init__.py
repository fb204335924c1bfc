"""Operators for preparing training text: archives, filters, de-duplication, tokens, packing."""
