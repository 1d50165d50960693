"""DataFrame-to-DataFrame operators: decoding, selection, reports and statistics."""
