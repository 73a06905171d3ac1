"""Column expressions for parsing, validation, metrics and common transformations.

Expressions that cover every field of a record are built as SQL strings. A string reaches the JVM
in one Py4J call, whereas the equivalent ``Column`` tree takes several calls per node.
"""
