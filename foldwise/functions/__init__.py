"""Spark SQL expression builders.

Expressions are passed around as SQL strings. A wide table needs thousands of operators, and a
string reaches the JVM in one call, whereas ``Column`` objects need several calls per operator.
"""
