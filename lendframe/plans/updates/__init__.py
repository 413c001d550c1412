"""Updates and deletions of stored rows, and the nightly run that applies every feed."""
