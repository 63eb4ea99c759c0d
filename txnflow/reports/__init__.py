"""Read-only reports on transactions, their loads and the jobs that publish them."""
