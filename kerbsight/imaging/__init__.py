"""Small NumPy helpers that run inside tasks, on one batch of images or outlines at a time."""
