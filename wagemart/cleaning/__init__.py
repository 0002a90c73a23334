"""Clean raw tables into facts: reconcile countries, filter responses and merge late deliveries."""
