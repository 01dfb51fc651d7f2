"""Record linkage by transitive identifier matching and text similarity."""
