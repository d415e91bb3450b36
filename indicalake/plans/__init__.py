"""Composed jobs: the lakehouse stages wired together and the named queries."""
