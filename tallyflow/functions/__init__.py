"""Column expressions: tokenizers, address numbers and log-field parsers.

All of them are built from Spark's own SQL functions, so they run inside
whole-stage code generation and work the same on batch and streaming frames.
"""
