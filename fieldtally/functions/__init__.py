"""Column expressions. All use Spark built-in functions, so no Python runs on executors."""
