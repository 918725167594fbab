"""Cell-level rules, implemented as Spark SQL expressions.

Each builder takes and returns SQL strings. This lets DataFrame code and registered SQL functions share one
definition, and sends a contract with hundreds of columns to the JVM in a single call.
"""
