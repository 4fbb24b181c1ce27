"""Column expressions for the business rules.

Everything here returns a ``Column`` built from Spark's built-in functions, so
the rules run inside whole-stage code generation with no Python in the hot
path.
"""
