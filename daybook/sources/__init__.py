"""Parsers that turn text documents into typed tables, plus CSV round trips."""
