"""Scalar transformations that take and return Spark SQL expression strings.

These are applied to about thirty columns per fact table. Strings reach the JVM in a single
``selectExpr`` call, whereas the equivalent ``Column`` tree takes thousands of Py4J calls. Wrap a
result in ``pyspark.sql.functions.expr`` to use it as a ``Column``.
"""
