"""The feed landing read as a stream and merged into the store per batch."""
