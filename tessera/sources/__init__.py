"""Readers for raw text inputs and writers for reports and results."""
