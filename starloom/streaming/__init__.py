"""Tables that are updated incrementally from a stream of micro-batches.

Late-arriving data is always accepted, so there is no watermark and Spark's state store could never
evict anything. State is kept in partitioned warehouse tables instead: each batch reads only the
affected partitions and shuffles only the rows matching its keys, and old dates cost nothing until
a late row arrives for them.
"""
