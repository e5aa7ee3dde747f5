"""DataFrame operators: joins, token-overlap join, aggregations, IDs and offsets, sorting and
organisation, Bloom filters, message-log analyses and skew-safe running positions."""
