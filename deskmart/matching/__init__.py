"""Audits of ticket-to-investor matching, and recovery of matches that the exact-match rules miss."""
