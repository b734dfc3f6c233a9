"""Job entry points that take paths, execute eagerly and write their results to storage."""
