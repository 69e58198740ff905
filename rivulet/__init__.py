"""rivulet: batch and streaming analytics jobs written as Spark DataFrame plans.

Every operator is a plain function from DataFrames to a DataFrame. Batch and
streaming forms share their column logic, and each job reads its inputs through
``rivulet.sources`` so the same code runs on files, topics or databases.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
