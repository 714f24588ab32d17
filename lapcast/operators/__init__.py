"""DataFrame transformations that are independent of table storage.

Most are lazy and only build a query plan. Those that use a window compute their group sizes eagerly, and some
checkpoint a shared intermediate result.
"""
