"""Whole jobs composed from the operators: the backlog build, the dashboard
publication and the snapshot bookkeeping of feed refreshes."""
