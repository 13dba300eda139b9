"""Load plans: landing to bronze, bronze to silver, silver to the gold star schema, and repairs."""
