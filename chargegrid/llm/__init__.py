"""Training-data operators: deduplication, language, mixing, sharding, archives and tokens.

Each module holds one operator with its own DataFrame interface;
``chargegrid.llm.queries`` applies them to the stored tables. Nothing else in
the library imports this package.
"""
