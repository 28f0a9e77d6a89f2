"""Analysis of aircraft tracks: each aircraft's positions ordered by time."""
