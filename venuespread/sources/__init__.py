"""Readers and writers: landed tables, the quote log, feeds and the best-quote store."""
