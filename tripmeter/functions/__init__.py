"""Column expressions that read dirty trip and log text.

All of them are built from Spark's own expressions, so they compile into whole-stage code and
never leave the JVM.
"""
