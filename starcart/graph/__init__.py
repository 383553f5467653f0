"""Graph jobs: customer identity resolution and product co-purchase analysis."""
