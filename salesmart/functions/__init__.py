"""Column expression helpers. All use only Spark built-ins and are safe under ANSI mode."""
