"""Jobs that bind operators to input folders and output locations."""
