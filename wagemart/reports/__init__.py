"""OLAP reports on median pay. Each takes `Facts`, so it runs on a warehouse or on raw tables."""
