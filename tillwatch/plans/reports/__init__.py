"""The three published tables, their variants, and the jobs that write them."""
