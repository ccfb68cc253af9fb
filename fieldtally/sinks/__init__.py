"""Sinks for stored tables and published reports. Writers are append-only: they only add new folders."""
