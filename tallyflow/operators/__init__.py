"""Reusable DataFrame operators: relational building blocks, text, pairs, graphs and ML."""
