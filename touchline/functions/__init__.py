"""Column expressions composed entirely of Spark built-in functions.

The most widely used ones are written as SQL strings, which take one JVM call to build instead of dozens.
"""
