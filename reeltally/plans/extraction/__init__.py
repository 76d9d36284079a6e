"""Transform landed API responses into dated bundles and report on extraction completeness."""
