"""Column expressions shared by the operators: time arithmetic, event-time
parsing and formatting, and exact money arithmetic.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
