"""Jobs that compose operators over a folder of landed tables."""
