"""Layer jobs (silver, gold, exploration) and the reports built on them."""
