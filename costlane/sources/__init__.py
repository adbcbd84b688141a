"""Reading raw exports, storing derived tables and writing reports."""
