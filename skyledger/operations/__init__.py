"""Airport and fleet operations analytics: status transitions, taxi times, rotations and connections."""
