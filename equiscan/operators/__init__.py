"""DataFrame transforms: dedupe, indicators, reshaping, universe and quality checks."""
