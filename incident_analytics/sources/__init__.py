"""Where data comes from and goes to: CSV feeds, table folders, published and versioned tables."""
