"""Reading the source tables with explicit schemas, and versioned report snapshots."""
