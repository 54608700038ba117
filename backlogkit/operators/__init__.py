"""DataFrame → DataFrame operators of the backlog: clean, consolidate, attribute,
filter, measure, rank and drill through."""
