"""Column expressions shared by the operators.  All are built-in Spark
expressions (JVM side, inside whole-stage codegen); only the XML helpers run
Python, batched through Arrow."""
