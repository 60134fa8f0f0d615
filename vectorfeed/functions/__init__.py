"""Column expressions used by the operators.  All but ``python_literal`` run in the JVM."""
