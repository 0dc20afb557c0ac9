"""Readers: warehouse tables, JSON Lines feeds, delimited roast files, JDBC."""
