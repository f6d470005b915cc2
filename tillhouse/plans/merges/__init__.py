"""Tables maintained by incremental batch merges. Reapplying any batch is idempotent."""
