"""DataFrame operators: scope filters, lookups, look-ahead, ordering, sketches."""
