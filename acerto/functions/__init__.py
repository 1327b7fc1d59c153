"""Column expressions for field parsing, money, order codes and labels. All run in the JVM."""
