"""Feature encodings and classifiers, persisted so they can be used to score later extracts."""
