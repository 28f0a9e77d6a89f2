"""Views of the position feed by location, route and receiver."""
