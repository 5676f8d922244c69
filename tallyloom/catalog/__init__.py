"""Product catalogues: extraction from captured pages, export, and change tracking."""
