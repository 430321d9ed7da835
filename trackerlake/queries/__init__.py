"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

They wire operators and jobs to the inputs. A query writes to scratch space unless it is given a
``root`` or a ``warehouse``. ``sql/`` contains equivalent queries in plain SQL, as a cross-check.
"""
