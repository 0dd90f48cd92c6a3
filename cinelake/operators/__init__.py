"""Reusable DataFrame operators: generic relational helpers and iterative
graph algorithms over membership (node, group) tables."""
