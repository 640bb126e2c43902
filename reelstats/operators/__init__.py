"""DataFrame -> DataFrame operators over the ratings tables."""
