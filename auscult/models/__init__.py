"""Risk model definitions, training and persistence."""
