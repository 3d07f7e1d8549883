"""Table maintenance jobs: idempotent loads, merges and refreshes."""
