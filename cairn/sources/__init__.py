"""Table loaders, file readers and writers."""
