"""Exact and approximate analytics on the silver tables, beyond the fifteen standard reports."""
