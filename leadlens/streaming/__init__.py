"""Structured Streaming jobs for touches, CRM lead states and ad spend."""
