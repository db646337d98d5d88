"""Native column expressions, all evaluated row by row in the JVM."""
