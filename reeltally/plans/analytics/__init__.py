"""Reports on channel and video growth, and on the catalogue and title features associated with it."""
