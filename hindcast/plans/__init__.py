"""End-to-end relations and reports built from the forecast history."""
