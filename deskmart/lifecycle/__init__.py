"""Ticket lifecycle analytics, from creation to latest state, derived from the status history."""
