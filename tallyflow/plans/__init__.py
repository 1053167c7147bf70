"""Jobs: each binds operators to stored tables in a data folder and returns the result frame.

Every job takes the session, the folder holding the input tables and its
parameters, so it can run as a standalone entry point over any copy of the
data.  Nothing is collected; the caller chooses the action or sink.
"""
