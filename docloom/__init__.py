"""docloom: keyed JSON document collections on Spark.

Store, change, search and summarise collections of documents with Spark
DataFrames: ``functions`` holds the text expressions (tokens, BM25, one-edit
matching, highlighting), ``operators`` the DataFrame operators (search,
replay of changes, keyed writes, ranking, batch search), ``sources`` the
readers and writers, ``streaming`` the Structured Streaming jobs and
``plans`` ready-made jobs over a folder of the store's tables.
"""
