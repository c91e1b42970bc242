"""Column expressions that use only Spark built-in functions. All are safe with ANSI mode on or off."""
