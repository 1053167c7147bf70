"""Structured Streaming sources, sinks and stateful operators.

Stream jobs read a message log (Kafka, or a folder of files with Kafka's
columns), text files arriving in a folder, or a socket, and write through
``foreachBatch`` sinks that are idempotent per batch id, so a batch that
is replayed after a failure replaces its own output.
"""
