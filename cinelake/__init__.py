"""cinelake: a Spark-native film-catalogue data lake.

Raw crawler responses and landed JSON Lines become typed trusted snapshots,
a star schema, a current film catalogue and the analytical tables behind a
dashboard that compares artists. Every step is a DataFrame transformation
that Spark plans, partitions and shuffles; see README.md for the map.
"""

__version__ = "0.1.0"
