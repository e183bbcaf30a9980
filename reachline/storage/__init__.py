"""Storage layer: versioned outputs, updatable tables and file exports."""
