"""martwright: a Spark-native sales warehouse with data-quality monitoring.

Messy sales land as text, are cleaned into a typed table, modelled into five
insert-only dimensions and a date-partitioned fact (the mart), checked by six
data-quality rules whose results are logged, reported on, exported as CSV and
replicated to a second store over JDBC.  Every step is a DataFrame plan.
"""

__version__ = "0.1.0"
