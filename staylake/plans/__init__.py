"""Models and reports of the marketplace, as DataFrame plans."""
