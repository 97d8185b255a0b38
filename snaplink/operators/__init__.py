"""DataFrame operators: snapshot cleaning, sampling, linkage, walks and graph algorithms."""
