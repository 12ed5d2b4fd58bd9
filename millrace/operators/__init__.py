"""DataFrame transformations that persist nothing and never concentrate a hot key in a single task."""
