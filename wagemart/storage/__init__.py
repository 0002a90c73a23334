"""Table storage: shared scratch space and atomically updated folders."""
