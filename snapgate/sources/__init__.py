"""Input tables and versioned outputs."""
