"""Citation graph algorithms, implemented as joins and aggregations over edge tables."""
