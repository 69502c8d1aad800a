"""Scalar expression helpers. Each takes and returns Spark SQL expression strings.

Strings are used because every ``Column`` operation is a separate call into the JVM, which makes an
expression over 25 columns about twenty times slower to build.
"""
