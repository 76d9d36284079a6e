"""Build the four published marts from the warehouse: two directory tables and two long tables of actuals and deltas."""
