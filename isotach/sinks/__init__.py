"""Output tables: facts, staging, cell state, quarantine, logs and products."""
