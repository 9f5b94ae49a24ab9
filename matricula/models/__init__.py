"""Models of first-term outcomes and of schools, fitted with Spark ML and DataFrame solvers."""
