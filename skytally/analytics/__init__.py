"""Flight, traffic and data quality analytics, implemented as DataFrame transformations."""
