"""DataFrame transformations, each processing all surveys in a single query plan."""
