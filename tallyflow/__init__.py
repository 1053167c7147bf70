"""tallyflow: log, text, graph, advertising and stream analytics as Spark DataFrame jobs.

Every operator is a function from DataFrames to a DataFrame.  Jobs in
``tallyflow.plans`` bind those operators to stored tables and return the
result frame without collecting it.
"""

__version__ = "0.1.0"
