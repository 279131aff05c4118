"""staylake: the data work of a short-stay rental marketplace on Spark.

Landing tables of hosts, listings and bookings are copied to bronze, typed
and deduplicated into silver, modelled into a gold star schema with a
monthly listing snapshot, checked for key integrity and reported on.
"""
