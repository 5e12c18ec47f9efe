"""Decision trees: fitting, scoring, run tracking and the model registry."""
