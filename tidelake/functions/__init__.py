"""Column-expression builders shared by the jobs. All are JVM-side built-ins."""
