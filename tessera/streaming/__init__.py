"""Running aggregates over tables that arrive as streams of files."""
