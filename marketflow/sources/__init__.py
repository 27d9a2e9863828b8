"""Readers for input tables and topics."""
