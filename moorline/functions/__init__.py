"""Scalar expressions shared by the operators.

Each function takes column names or arbitrary Spark SQL expressions and returns a SQL string for
``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. A SQL string takes a single Py4J call,
whereas a ``Column`` tree needs a dozen calls per node. Both produce the same Catalyst plan.
"""
