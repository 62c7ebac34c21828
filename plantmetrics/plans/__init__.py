"""Dashboard views and panels over the stored tables."""
