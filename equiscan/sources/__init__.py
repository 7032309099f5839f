"""Readers for landed tables, exchange directory files, index pages and provider payloads."""
