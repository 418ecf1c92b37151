"""starloom: a Spark-native star-schema loader and analytics library for music listening logs.

Raw JSON activity logs and song catalogue records are parsed with a declared schema,
validated into typed staging tables, reshaped into a star schema (users, songs, artists,
time and the songplays fact) and analysed with DataFrame jobs that scale with the data.
"""

__version__ = "0.1.0"
