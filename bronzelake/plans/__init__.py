"""plans of the bronzelake library."""
