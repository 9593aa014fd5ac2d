"""Dashboard views composed from the reports at one shared instant."""
