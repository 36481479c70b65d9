"""Read-only reports on the warehouse and its loads, written as DataFrame transformations."""
