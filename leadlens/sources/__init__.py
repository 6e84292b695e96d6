"""Readers and writers: raw extracts, the warehouse and report exports."""
