"""Graph analysis of the route network and of aircraft identities."""
