"""Column expressions for business logic. Nothing here triggers a Spark job."""
