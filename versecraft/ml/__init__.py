"""MLlib pipeline stages and training of the genre classifier."""
