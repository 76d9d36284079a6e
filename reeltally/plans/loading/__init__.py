"""Load bundles into the warehouse and maintain its tables."""
