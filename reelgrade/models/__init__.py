"""Feature encoders and classifiers that are fitted on one DataFrame and applied to others."""
