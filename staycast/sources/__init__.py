"""Read inputs and publish outputs on any file system accessible to Spark."""
