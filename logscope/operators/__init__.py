"""Lazy DataFrame operators over the typed log table."""
